"""Check that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, lit
from emberline.operators import sketches
from emberline.plans.logs_sql import INGEST_ACCESS_LOG, TIMED_REQUESTS
from emberline.plans.texts_sql import TOKENIZE_TEXT


def assert_distinct_counts(rows, exact: list[tuple]) -> None:
    assert {key: count for key, count, _ in rows} == {
        key: count for key, count, _ in exact
    }
    estimates = {key: estimate for key, _, estimate in rows}
    for key, _, distinct in exact:
        assert abs(estimates[key] - distinct) <= (
            max(2, 0.05 * distinct) if distinct else 0
        )


def assert_quantiles(
    rows, values: dict, quantiles, scale: int, rank_error: float
) -> None:
    assert sorted(row[:2] for row in rows) == [
        (key, q) for key in sorted(values) for q in quantiles
    ]
    for key, q, count, value in rows:
        sorted_values = values[key]
        lower_rank = bisect_left(sorted_values, value)
        upper_rank = bisect_right(sorted_values, value)
        assert count == len(sorted_values) and lower_rank < upper_rank
        assert (
            lower_rank <= (q / scale + rank_error) * count
            and upper_rank >= (q / scale - rank_error) * count
        )


def assert_frequent(rows, exact: Counter, min_support: float) -> None:
    total = exact.total()
    assert {row[0] for row in rows} >= {
        value for value, count in exact.items() if count > min_support * total
    }
    for value, estimate, reported_total in rows:
        assert reported_total == total and exact[value] >= 0.75 * min_support * total
        assert 0 <= exact[value] - estimate <= 0.25 * min_support * total


def test_approx_distinct_clients_per_day(archive):
    exact_sql = f"SELECT CAST(moment AS DATE), count(*), count(DISTINCT ip_address) FROM ({TIMED_REQUESTS}) GROUP BY 1"
    assert_distinct_counts(
        archive.rows("approx_distinct_clients"), archive.sql(exact_sql)
    )


def test_approx_vocabulary_size_per_language(archive):
    tokens_sql = f"SELECT lang, nullif(unnest(words || ['']), '') AS token FROM documents NATURAL JOIN ({TOKENIZE_TEXT})"
    exact = archive.sql(
        f"SELECT lang, count(token), count(DISTINCT token) FROM ({tokens_sql}) GROUP BY lang"
    )
    assert_distinct_counts(archive.rows("approx_vocabulary_size"), exact)


def test_approx_distinct_is_invariant_to_duplicates_and_partitioning(spark):
    df = spark.range(400_000).select((col("id") % 400 == 0).alias("key"), "id")
    baseline = sketches.approx_distinct(df, "key", "id").collect()
    assert_distinct_counts(baseline, [(True, 1000, 1000), (False, 399_000, 399_000)])
    with_duplicates = sketches.approx_distinct(
        df.union(df).repartition(5), "key", "id"
    ).collect()
    assert {row.key: row.distinct for row in with_duplicates} == {
        row.key: row.distinct for row in baseline
    }


def test_approx_size_quantiles(archive):
    sizes = archive.sql(
        f"SELECT response_code, list_sort(list(content_size)) FROM ({INGEST_ACCESS_LOG}) GROUP BY 1"
    )
    assert_quantiles(
        archive.rows("approx_size_quantiles"), dict(sizes), (50, 90, 99), 100, 0.001
    )


def test_approx_quantiles_when_input_exceeds_sketch_capacity(spark):
    values = range(2**60, 2**60 + 7 * 2_000_000, 7)
    df = spark.range(values.start, values.stop, values.step, 50).withColumn(
        "key", lit(1)
    )
    actual = sketches.approx_quantiles(
        df, "key", "id", range(1, 100), 100, 0.001
    ).collect()
    assert_quantiles(actual, {1: values}, range(1, 100), 100, 0.001)


def test_approx_frequent_endpoints(archive):
    exact = Counter(
        dict(
            archive.sql(
                f"SELECT endpoint, count(*) FROM ({INGEST_ACCESS_LOG}) GROUP BY 1"
            )
        )
    )
    assert_frequent(archive.rows("approx_frequent_endpoints"), exact, 0.001)


def test_frequent_values_are_detected_in_high_cardinality_input(spark):
    value_expr = "if(id % 3 = 0, 'hot', if(id % 99 = 1, 'thin', if(id < 4700, 'early', string(id))))"
    df = spark.range(0, 300_000, 1, 3).selectExpr(f"{value_expr} AS text")
    actual = sketches.frequent_values(df, "text", share=0.01).collect()
    assert {row.value for row in actual} == {"hot", "thin", "early"}
    assert_frequent(actual, Counter(df.toArrow()["text"].to_pylist()), 0.01)
