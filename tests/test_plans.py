"""Tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from emberline.jobs import spam_filter
from emberline.models import spam
from emberline.operators import mail, movies, recommend
from emberline.operators.als import FactorModel
from emberline.operators.features import CategoryIndex
from emberline.operators.ratings import baseline_errors
from emberline.plans.catalog import named_queries
from emberline.sources.files import read_mail_manifest
from emberline.sources.folders import read_mail_folder
from emberline.workspace import materialize
from tests.support import physical_plan, recorded_plans, session_settings

QUERIES_REQUIRING_PYTHON = {
    "labelled_mail",
    "mail_manifest_audit",
    "spam_holdout_predictions",
    "sql_read_mail",
}
# Disable auto-broadcast and lower the AQE skew thresholds so a few thousand rows behave like large, skewed tables.
LARGE_TABLE_CONF = {
    # Match a session created without the library's own config.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
}


def final_plan(archive, query_name: str) -> str:
    return archive.result(query_name).plan.partition("== Initial Plan ==")[0]


def find_expensive_operators(plans: list[str]) -> set[str]:
    assert plans
    return set(
        re.findall(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
        )
    )


@pytest.mark.parametrize("name", named_queries())
def test_executed_plans_avoid_cross_joins_and_row_wise_python_udfs(sample, name):
    assert not find_expensive_operators(sample.executed_plans(name))
    assert final_plan(sample, name).count("ArrowEvalPython") == (
        name in QUERIES_REQUIRING_PYTHON
    )


def test_detects_cross_join_upstream_of_materialized_table(spark):
    with recorded_plans(spark) as plans:
        spark.sparkContext.addJobTag("hidden")
        materialized_df = materialize(
            spark.range(3).crossJoin(spark.range(3).toDF("other"))
        )
        spark.sparkContext.removeJobTag("hidden")
    assert find_expensive_operators(plans["hidden"]) and not find_expensive_operators(
        [physical_plan(materialized_df)]
    )


def test_top_endpoints_prunes_columns_and_aggregates_before_shuffle(sample):
    plan = final_plan(sample, "log_top_endpoints")
    assert "ReadSchema: struct<line:string>" in plan and "TakeOrderedAndProject" in plan
    assert plan.index("Exchange hashpartitioning(endpoint") < plan.index(
        "partial_count"
    )
    assert plan.count("split(") == 1 and "content_size" not in plan


@pytest.mark.parametrize(
    ("name", "parser"),
    [("purchase_stats", "from_json("), ("labelled_mail", "regexp_extract_all(")],
)
def test_expensive_parsers_run_once_per_row(sample, name, parser):
    assert final_plan(sample, name).count(parser) == 1


def test_holdout_filter_runs_before_mail_decoding(sample):
    plan = final_plan(sample, "spam_holdout_predictions")
    assert "md5(" in plan[plan.index("ArrowEvalPython") :].partition("FileScan")[0]


def test_mail_read_from_directory_is_never_broadcast(spark, tmp_path):
    mail_dir = tmp_path / "mail"
    manifest_path = tmp_path / "labels"
    mail_dir.mkdir()
    # These messages are synthetic test data.
    for i in range(40):
        (mail_dir / f"{i}.eml").write_text(
            "\nmeeting agenda" if i % 2 else "\ncheap pills"
        )
    manifest_path.write_text("".join(f"{i % 2} {i}.eml\n" for i in range(40)))
    manifest_df = read_mail_manifest(spark, str(manifest_path))
    texts_df = mail.extract_mail_texts(read_mail_folder(spark, str(mail_dir)))
    with recorded_plans(spark) as plans:
        spark.sparkContext.addJobTag("folder")
        report_rows = spam_filter.run(
            spark, str(manifest_path), str(mail_dir)
        ).collect()
        labelled_rows = mail.join_labels_to_texts(manifest_df, texts_df).collect()
        threshold_rows = spam.evaluate_holdout_thresholds(
            manifest_df, texts_df
        ).collect()
        spark.sparkContext.removeJobTag("folder")
    assert (
        len(labelled_rows) == 40
        and report_rows[0].accuracy == threshold_rows[0].auc == 1
    )
    join_strategies = re.findall(
        r"(\w+Join)\s+Left keys \[1\]: \[file_name", "".join(plans["folder"])
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_top_rated_per_user_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr(
        "id % 3 AS user_id", "id AS movie_id", "id AS line_id", "id % 5 AS rating"
    )
    plan = physical_plan(movies.top_rated_per_user(df))
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 500) AS key"
    )


def hot_category(spark):
    return CategoryIndex.fit(make_skewed_df(spark), ["key"]).index(
        make_skewed_df(spark)
    )


def hot_movie(spark):
    recs_df = make_skewed_df(spark).selectExpr(
        "id AS user_id", "1 AS place", "key AS movie_id", "1.0 AS score"
    )
    return movies.with_titles(
        recs_df,
        spark.range(500).selectExpr("id AS movie_id", "'t' AS title", "1 AS year"),
    )


def hot_file_name(spark):
    manifest_df = make_skewed_df(spark).selectExpr(
        "string(key) AS file_name", "string(id) AS label"
    )
    messages_df = spark.range(500).selectExpr(
        "string(id) AS file_name", r"binary('\ntext') AS raw_bytes"
    )
    return mail.join_labels_to_texts(manifest_df, mail.extract_mail_texts(messages_df))


def make_skewed_ratings(spark):
    """Return ratings in which one user and one movie each account for a third of the rows."""
    select_exprs = (
        "int(key) AS user_id",
        "int(if(id % 3 = 0, 0, pmod(id, 500))) AS movie_id",
        "double(id) AS rating",
    )
    return materialize(make_skewed_df(spark).selectExpr(*select_exprs))


def vectors(spark, id_col: str):
    return materialize(
        spark.range(500).selectExpr(f"int(id) AS {id_col}", "array(1f) AS factors")
    )


def hot_prediction(spark):
    return FactorModel(
        vectors(spark, "user_id"), vectors(spark, "movie_id"), ""
    ).predict(make_skewed_ratings(spark))


@pytest.mark.parametrize(
    "join", [hot_category, hot_movie, hot_file_name, hot_prediction]
)
def test_skew_join_splits_hot_key_and_preserves_row_count(spark, join):
    with session_settings(spark, LARGE_TABLE_CONF):
        joined_df = join(spark)
        assert len(joined_df.collect()) == 30_000
        assert physical_plan(joined_df).count("Join(skew=true)") == (
            2 if join is hot_prediction else 1
        )


def test_baselines_and_exclusions_use_skew_joins(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        ratings_df = make_skewed_ratings(spark)
        errors_df = baseline_errors(ratings_df, ratings_df)
        assert {row.scored for row in errors_df.collect()} == {30_000}
        assert physical_plan(errors_df).count("Join(skew=true)") == 2
        tiers_df = vectors(spark, "movie_id").selectExpr(
            "movie_id", "movie_id % 2 AS tier"
        )
        exclusions_df = recommend._group_exclusions_by_tier(ratings_df, tiers_df)
        assert (
            sum(len(row.excluded) for row in exclusions_df.collect())
            == ratings_df.drop("rating").distinct().count()
        )
        assert "Join(skew=true)" in physical_plan(exclusions_df)
