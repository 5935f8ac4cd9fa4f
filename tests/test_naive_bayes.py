"""Tests for the DataFrame-based Naive Bayes model, checked against worked examples and MLlib."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from emberline.functions.vectors import from_array
from emberline.operators.frames import create_small_dataframe
from emberline.operators.naive_bayes import MAX_BROADCAST_WEIGHTS, NaiveBayesModel
from emberline.plans.snippets_sql import fold_predictions
from emberline.streaming.runner import start
from tests.support import assert_same_rows

parametrize_scoring_strategy = pytest.mark.parametrize(
    "max_shipped", [MAX_BROADCAST_WEIGHTS, 1], ids=["shipped", "joined"]
)


def examples(spark, rows, label_type="string"):
    df = create_small_dataframe(
        spark, rows, f"label {label_type}, values array<double>"
    )
    return df.withColumn("features", from_array(col("values")))


def test_fitted_weights_match_worked_example(spark):
    model = NaiveBayesModel.fit(
        examples(spark, [("a", [3, 0]), ("a", [2, 1]), ("b", [0, 3])]), width=2
    )
    probabilities = [
        ("a", 0, 0.6, 0.75),
        ("a", 1, 0.6, 0.25),
        ("b", 0, 0.4, 0.2),
        ("b", 1, 0.4, 0.8),
    ]
    expected = [
        (label, feature, math.log(prior), math.log(weight))
        for label, feature, prior, weight in probabilities
    ]
    assert_same_rows(
        model.weights.select("label", "feature", "log_prior", "log_weight"), expected
    )


@parametrize_scoring_strategy
def test_predictions_match_mllib(spark, max_shipped):
    rng = np.random.default_rng(1)
    rows = [
        (label, rng.poisson([1 + label, 0.3, 2, 0, 0.1 * label]).tolist())
        for label in [0, 0, 1, 2] * 25
    ]
    df = examples(spark, [*rows, (1, [0] * 5)], "int")
    model = NaiveBayesModel(
        NaiveBayesModel.fit(df, 5, smoothing=0.1).weights, max_shipped
    )
    mllib_df = df.withColumn("features", array_to_vector("values"))
    expected = NaiveBayes(smoothing=0.1).fit(mllib_df).transform(mllib_df).collect()
    assert_same_rows(
        model.predict(df).select("values", "prediction", "probability"),
        [
            (row["values"], int(row.prediction), float(max(row.probability)))
            for row in expected
        ],
    )


@parametrize_scoring_strategy
def test_ties_resolve_to_smallest_label_or_most_frequent_class(spark, max_shipped):
    # The priors are 1/3 and 2/3 and the first feature's weights are 2/3 and 1/3, so that feature alone yields a tie.
    train_df = examples(
        spark, [("a", [1, 0]), ("b", [0, 1]), ("b", [0, 0]), ("b", [0, 0])]
    )
    for prefer_common, expected_label in ((False, "a"), (True, "b")):
        model = NaiveBayesModel(
            NaiveBayesModel.fit(train_df, 2, prefer_common=prefer_common).weights,
            max_shipped,
        )
        scored_df = model.predict(examples(spark, [(None, [1, 0])]))
        assert_same_rows(
            scored_df.select("prediction", "probability"), [(expected_label, 0.5)]
        )


def test_reloaded_model_scores_very_long_texts(spark, tmp_path):
    NaiveBayesModel.fit(examples(spark, [("a", [3, 0]), ('"b\\', [0, 3])]), 2).save(
        str(tmp_path / "model")
    )
    scored_df = NaiveBayesModel.load(spark, str(tmp_path / "model")).predict(
        examples(spark, [(None, [0, 1e6])])
    )
    expected = ('"b\\', math.log(0.5) + 1e6 * math.log(0.8), 1.0)
    assert_same_rows(scored_df.select("prediction", "score", "probability"), [expected])


def test_empty_training_set_yields_null_prediction(spark):
    scored_df = NaiveBayesModel.fit(examples(spark, []), 2).predict(
        examples(spark, [("a", [1, 0])])
    )
    assert_same_rows(
        scored_df.select("prediction", "score", "probability"), [(None, None, None)]
    )


@pytest.mark.parametrize("width", [3, MAX_BROADCAST_WEIGHTS])
def test_streaming_predictions_match_batch_at_any_model_size(spark, tmp_path, width):
    rows = [("a", [3, 0, 1]), ("b", [0, 2, 1]), ("b", [1, 1]), ("c", [])]
    examples(spark, rows).write.parquet(f"{tmp_path}/in")
    batch_df = spark.read.parquet(f"{tmp_path}/in")
    model = NaiveBayesModel.fit(batch_df, width, prefer_common=True).save(
        f"{tmp_path}/model"
    )
    scored_df = model.predict(
        spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/in")
    )
    start(
        spark,
        scored_df.writeStream.option("path", f"{tmp_path}/out"),
        str(tmp_path),
        None,
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), model.predict(batch_df).collect()
    )


def test_cross_validation_matches_separate_fit_per_param_set_and_fold(archive):
    rows = archive.rows("content_cross_validation_job")
    assert len({row[:3] for row in rows}) == 12
    for row in rows:
        pairs = archive.sql(fold_predictions(*row[:3]))
        actual, predicted = (Counter(pair[i] for pair in pairs) for i in (0, 1))
        f1 = sum(
            n / len(pairs) * 2 * pairs.count((label, label)) / (n + predicted[label])
            for label, n in actual.items()
        )
        mean_f1 = np.mean([other.weighted_f1 for other in rows if other[:2] == row[:2]])
        assert row[3:6] == pytest.approx((len(pairs), f1, mean_f1))
    best_params = min(rows, key=lambda row: (-round(row.mean_f1, 9), row[:2]))[:2]
    is_correct = [
        label == prediction
        for label, prediction in archive.sql(fold_predictions(*best_params, 3))
    ]
    accuracy = pytest.approx(np.mean(is_correct)) if is_correct else None
    assert all(
        row[6:] == ((True, accuracy) if row[:2] == best_params else (False, None))
        for row in rows
    )
