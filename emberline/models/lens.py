"""Predict the contact lens type from nine eye examination features, ``f0`` to ``f8``.

The features are binary, so even a very large table has few distinct combinations. Samples are
aggregated into counts first, so the model trains on and scores each distinct case once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, forall

from emberline.functions.fields import is_finite
from emberline.functions.vectors import from_array
from emberline.operators.frames import create_small_dataframe
from emberline.operators.naive_bayes import NaiveBayesModel
from emberline.workspace import checkpoint, materialize

FEATURES = tuple(f"f{index}" for index in range(9))


class LensClassifier:
    """Naive Bayes classifier trained on samples with a ``label`` and no missing or negative feature values."""

    def __init__(self, samples: DataFrame):
        self._samples = samples
        case_counts = samples.groupBy(*FEATURES, "label").agg(
            count("*").alias("copies")
        )
        self._cases = _with_features(checkpoint(case_counts))
        self.model = NaiveBayesModel.fit(
            self._cases.dropna(subset="label"), len(FEATURES), weight="copies"
        )

    def judged_cases(self) -> DataFrame:
        """Return ``(label, prediction, copies)`` for each distinct training case."""
        return self.model.predict(self._cases.dropna(subset="label")).select(
            "label", "prediction", "copies"
        )

    def predicted_samples(self) -> DataFrame:
        """Return the samples with valid features, labelled or not, with a ``prediction`` and its ``probability``."""
        predictions = (
            self.model.predict(self._cases)
            .select(*FEATURES, "prediction", "probability")
            .distinct()
        )
        return self._samples.join(materialize(predictions), list(FEATURES)).drop(
            *FEATURES
        )

    def predict_one(self, feature_values: Sequence[int]) -> int | None:
        """Predict the lens type for a single examination, or return None if no prediction is possible."""
        schema = ", ".join(f"{name} int" for name in FEATURES)
        sample = create_small_dataframe(
            self._samples.sparkSession, [feature_values], schema
        )
        row = self.model.predict(_with_features(sample)).first()
        return row and row.prediction


def _with_features(cases: DataFrame) -> DataFrame:
    feature_values = array([col(name).try_cast("double") for name in FEATURES])
    is_valid = forall(feature_values, lambda value: (value >= 0) & is_finite(value))
    return cases.filter(is_valid).withColumn("features", from_array(feature_values))
