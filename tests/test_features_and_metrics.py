"""Tests for categorical encoding, data splitting, ranking and evaluation metrics."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, desc

from emberline.functions.sampling import deterministic_uniform
from emberline.functions.vectors import decode_one_hot, from_mllib, to_mllib
from emberline.operators import metrics
from emberline.operators.features import CategoryIndex, assemble
from emberline.operators.frames import create_small_dataframe
from emberline.operators.ranking import rank_all
from emberline.operators.stages import Assembler, CategoryEncoder
from tests.support import assert_same_rows, evaluate, session_settings


def make_letters_df(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "letter string"
    )


def test_one_hot_keeps_all_categories_and_decodes_to_index(spark):
    category_index = CategoryIndex.fit(
        make_letters_df(spark, ["b", "a", "c", "c", None]), ["letter"]
    )
    expected_indices = {"a": 1, "b": 2, "c": 0, None: None}
    assert_same_rows(
        category_index.index(make_letters_df(spark, expected_indices)),
        expected_indices.items(),
    )

    df = category_index.one_hot(
        make_letters_df(spark, ["b", "c", "new", None]), allow_unseen=True
    )
    rows = df.select(
        "letter", to_mllib(col("letter_vector")), decode_one_hot(col("letter_vector"))
    ).collect()
    assert {letter: (list(vector), decoded) for letter, vector, decoded in rows} == {
        "b": ([0, 0, 1], 2),
        "c": ([1, 0, 0], 0),
        "new": ([0, 0, 0], None),
        None: ([0, 0, 0], None),
    }
    with pytest.raises(SparkRuntimeException, match="Unseen value in letter: new"):
        category_index.index(make_letters_df(spark, ["new"])).collect()


def test_assembled_vectors_match_mllib(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), rng.choice("xxyyz"), rng.choice([0, -1.5, 7]))
        for _ in range(60)
    ]
    df = create_small_dataframe(spark, rows, "a string, b string, total double")
    stages = [
        StringIndexer(inputCols=["a", "b"], outputCols=["i", "j"]),
        OneHotEncoder(inputCols=["i", "j"], outputCols=["u", "v"], dropLast=False),
        VectorAssembler(inputCols=["u", "total", "v"], outputCol="expected"),
    ]
    encoded_df = CategoryIndex.fit(df, ["a", "b"]).one_hot(
        Pipeline(stages=stages).fit(df).transform(df)
    )
    assembled_df = assemble(encoded_df, ["a_vector", "total", "b_vector"])
    vectors_df = assembled_df.select(
        "expected", to_mllib(col("features")), to_mllib(from_mllib(col("expected")))
    )
    for expected, assembled, round_tripped in vectors_df.collect():
        assert list(expected) == list(assembled) == list(round_tripped)


@pytest.mark.parametrize("columns", [None, []])
@pytest.mark.parametrize("step", [CategoryIndex.fit, assemble])
def test_requires_at_least_one_column(spark, step, columns):
    with pytest.raises(ValueError, match="at least one column"):
        step(make_letters_df(spark, ["a"]), columns)


def test_deterministic_uniform_uses_md5_prefix(spark):
    assert evaluate(spark, deterministic_uniform("value"), [7], "int") == [
        1772634599 / 2**32
    ]


def test_ranking_spans_partitions_and_restarts_in_each_group(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.choice([1, 1, 1, 2, 9]), index)
        for index in range(3000)
    ]
    df = create_small_dataframe(spark, rows, "team string, points int, id int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_all(df, [desc("points"), "id"], group=["team"])
    expected = [
        (*row, rank)
        for team in "abc"
        for rank, row in enumerate(
            sorted((row for row in rows if row[0] == team), key=lambda row: -row[1]), 1
        )
    ]
    assert ranked_df.rdd.getNumPartitions() > 3
    assert_same_rows(ranked_df, expected)


def test_metrics_match_worked_example(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "a"), ("c", "b")]
    df = create_small_dataframe(spark, pairs, "label string, prediction string")
    precision = {"a": 2 / 3, "b": 1 / 3, "c": 0.0}
    assert_same_rows(metrics.accuracy_and_weighted_f1(df), [(6, 0.5, 7 / 15)])
    assert_same_rows(
        metrics.precision_by_label(df).select("label", "class_precision"),
        precision.items(),
    )
    assert_same_rows(
        metrics.classification_report(df),
        [
            (label, pred, pairs.count((label, pred)), precision[pred], 0.5)
            for label in "abc"
            for pred in "abc"
        ],
    )


def test_metrics_match_mllib(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0, 0, 1, 2]), rng.choice([0, 1, 1, 3])) for _ in range(200)]
    df = create_small_dataframe(spark, rows, "label double, prediction double")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in ("accuracy", "f1")
    ]
    assert_same_rows(metrics.accuracy_and_weighted_f1(df), [(200, *expected)])
    assert_same_rows(
        metrics.regression_error(df), [(200, RegressionEvaluator().evaluate(df))]
    )


def test_null_prediction_is_always_incorrect(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (1, None), (None, None)], "label int, prediction int"
    )
    assert [row.result for row in metrics.with_prediction_result(df).collect()] == [
        "OK",
        "WRONG",
        "WRONG",
    ]


def test_custom_stages_fit_save_and_load_in_mllib_pipeline(spark, tmp_path):
    rows = (
        [("yes", "", 2, [0.5, 0.0])] * 3
        + [("no", "b", 0, [0.0, 7.0])] * 2
        + [("no", "unseen", 0, [0.0, 0.0])]
    )
    df = create_small_dataframe(
        spark, rows, "answer string, kind string, n int, more array<double>"
    )
    df = df.withColumn("dense", array_to_vector("more"))
    stages = [
        CategoryEncoder(inputCols=["answer"], outputCols=["label"]),
        CategoryEncoder(
            inputCols=["kind"], outputCols=["sparse"], oneHot=True, skipUnseen=True
        ),
        Assembler(inputCols=["sparse", "n", "dense"], outputCol="features"),
        LogisticRegression(maxIter=3),
    ]
    Pipeline(stages=stages).fit(df.filter("kind != 'unseen'")).save(
        str(tmp_path / "model")
    )
    scored_rows = PipelineModel.load(str(tmp_path / "model")).transform(df).collect()
    expected = [(0.0, 0.0, [1, 0, 2, 0.5, 0])] * 3 + [(1.0, 1.0, [0, 1, 0, 0, 7])] * 2
    assert (
        sorted(
            (row.label, row.prediction, row.features.toArray().tolist())
            for row in scored_rows
        )
        == expected
    )
