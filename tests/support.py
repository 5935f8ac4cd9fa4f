"""Test helpers for running named queries and comparing rows."""

import json
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from emberline.filesystem import SharedPath
from emberline.operators.frames import create_small_dataframe
from emberline.plans.catalog import named_queries


class QueryResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list
    plan: str


class Archive:
    """A directory of Parquet tables, with a DuckDB view per table and cached results for all named queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.duck = duckdb.connect()
        for table_path in Path(folder).glob("*.parquet"):
            self.duck.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )

    def sql(self, statement: str) -> list[tuple]:
        return self.duck.execute(statement).fetchall()

    def result(self, name: str) -> QueryResult:
        return self._results[name].result()

    def rows(self, name: str) -> list:
        return self.result(name).rows

    def executed_plans(self, name: str) -> list[str]:
        """Return all physical plans the query executed, including those that materialized intermediate results."""
        self.result(name)
        return self._plans[name]

    @cached_property
    def _results(self) -> dict:
        """Run all named queries concurrently, since planning dominates the runtime on small tables."""

        def run_query(name: str, query) -> QueryResult:
            self.spark.sparkContext.clearJobTags()
            self.spark.sparkContext.addJobTag(name)
            df = query(self.spark, self.folder)
            return QueryResult(df.dtypes, df.collect(), physical_plan(df))

        with recorded_plans(self.spark) as self._plans, ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(run_query, name, query)
                for name, query in named_queries().items()
            }


@contextmanager
def recorded_plans(spark: SparkSession):
    """Capture physical plans by job tag using a temporary event log. The yielded dict is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    plans_by_tag = defaultdict(list)
    with TemporaryDirectory() as log_dir:
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "plans",
            sc.applicationAttemptId(),
            spark._jvm.java.io.File(log_dir).toURI(),
            conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield plans_by_tag
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "plans").open() as event_log:
            for event in map(
                json.loads,
                (line for line in event_log if "SQLExecutionStart" in line[:100]),
            ):
                for tag in event["jobTags"]:
                    plans_by_tag[tag].append(event["physicalPlanDescription"])


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_at_commit(number: int):
    """Simulate a crash at the n-th commit, after its data is written but before the commit is published."""
    original_publish = SharedPath.publish_text
    commit_counter = count(1)

    def publish_or_raise(path: SharedPath, text: str) -> None:
        if next(commit_counter) == number:
            raise Stopped
        original_publish(path, text)

    with patch.object(SharedPath, "publish_text", publish_or_raise):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_lines_df(
    spark: SparkSession, lines: list[str], first_id: int = 0
) -> DataFrame:
    return create_small_dataframe(
        spark, list(enumerate(lines, first_id)), "line_id bigint, line string"
    )


def evaluate(
    spark: SparkSession, expression, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression on a ``value`` column containing ``values`` and return the results in input order."""
    # Without the shuffle, Spark would fold the expression while planning instead of running it in tasks.
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"id int, value {data_type}"
    ).repartition(2)
    return [result for _, result in sorted(df.select("id", expression).collect())]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
