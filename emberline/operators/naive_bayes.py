"""Multinomial Naive Bayes with the model stored as a DataFrame.

Fitting is a single aggregation that sums the features per class. The results match MLlib's
``NaiveBayes``, but the counts are retained, so they can be published, stored as Parquet, and updated
incrementally from a stream. Labels keep their original type instead of being converted to indices.

The ``features`` column must hold non-negative vectors in the ``functions.vectors`` format.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    ln,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType

from emberline.filesystem import SharedPath, resolve_task_filesystem
from emberline.functions import vectors
from emberline.operators.frames import with_column_evaluated_once
from emberline.operators.ranking import rank_all
from emberline.workspace import checkpoint, materialize, new_scratch_path

# Models with up to this many weights are broadcast to every task as a literal. Larger models are joined.
MAX_BROADCAST_WEIGHTS = 100_000
# Floating-point sums depend on summation order, so scores within this relative tolerance count as ties.
TIE_TOLERANCE = 1e-12
# The bias feature is 1 in every row, so its sum is the example count. Its weight is the log prior.
_BIAS_FEATURE_INDEX = -1


def count_features(train_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the sufficient statistics for fitting a model as ``(label, feature, total)``.

    The optional ``weight`` column holds the number of identical examples each row represents.
    """
    sample_weight = (col(weight) if weight else lit(1)).alias("copies")
    entries_df = train_df.select(
        "label", sample_weight, inline(_with_bias(col("features.entries")))
    )
    total = F.sum(col("value") * col("copies"))
    return entries_df.groupBy("label", col("index").alias("feature")).agg(
        total.alias("total")
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Merge ``count_features`` results from multiple batches."""
    return counts.groupBy("label", "feature").agg(F.sum("total").alias("total"))


class NaiveBayesModel:
    """A Naive Bayes classifier backed by a ``weights`` DataFrame with one row per class and feature.

    Its columns are ``(label, feature, examples, total, log_prior, log_weight, priority)``. Ties
    are broken by descending priority, then ascending label.
    """

    def __init__(
        self, weights_df: DataFrame, max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS
    ):
        self.weights = weights_df
        self._max_shipped = max_broadcast_weights

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        width: int,
        smoothing: float = 1.0,
        prefer_common: bool = False,
        weight: str | None = None,
    ) -> "NaiveBayesModel":
        """Fit a model on rows with a ``label``, ``features`` of length ``width``, and an optional ``weight`` column."""
        return cls.from_counts(
            count_features(train_df, weight), width, smoothing, prefer_common
        )

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        width: int,
        smoothing: float = 1.0,
        prefer_common: bool = False,
    ) -> "NaiveBayesModel":
        """Fit a model from ``count_features`` output. With ``prefer_common``, ties go to the more frequent class."""
        if smoothing <= 0:
            raise ValueError(f"Smoothing must be positive, not {smoothing}")
        counts = checkpoint(counts)
        is_bias = col("feature") == _BIAS_FEATURE_INDEX
        prior_denominator = (
            counts.where(is_bias)
            .select(F.sum("total") + count("*") * smoothing)
            .scalar()
        )
        class_totals_df = counts.groupBy("label").agg(
            F.sum(when(is_bias, col("total"))).cast("bigint").alias("examples"),
            F.sum(when(is_bias, 0.0).otherwise(col("total"))).alias("class_total"),
        )
        class_features_df = class_totals_df.withColumn(
            "feature", explode(sequence(lit(0), lit(width - 1)))
        )
        total = coalesce("total", lit(0.0))
        weights_df = class_features_df.join(
            counts, ["label", "feature"], "left"
        ).select(
            "label",
            "feature",
            "examples",
            total.alias("total"),
            ln((col("examples") + smoothing) / prior_denominator).alias("log_prior"),
            ln((total + smoothing) / (col("class_total") + smoothing * width)).alias(
                "log_weight"
            ),
            (col("examples") * int(prefer_common)).alias("priority"),
        )
        return cls(weights_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Load a model written to ``path`` by ``save``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> "NaiveBayesModel":
        """Write the weights as Parquet and return a model backed by the saved files."""
        return NaiveBayesModel(materialize(self.weights, path), self._max_shipped)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely class as ``prediction``, with its log ``score`` and posterior ``probability``.

        ``df`` must have a ``features`` column and may be streaming. All three output columns are null if
        the model was fitted on no examples.
        """
        scored_df = self.class_scores(df, "_scores")
        max_score = col("score")
        tied = F.filter(
            "_scores",
            lambda candidate: candidate["score"]
            >= max_score - TIE_TOLERANCE * F.abs(max_score),
        )
        sum_exp = aggregate(
            "_scores.score", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        return (
            scored_df.withColumn("score", array_max("_scores.score"))
            .withColumns(
                {
                    "prediction": get(tied, 0)["label"],
                    "probability": try_divide(lit(1.0), sum_exp),
                }
            )
            .drop("_scores")
        )

    def class_scores(self, df: DataFrame, out: str = "scores") -> DataFrame:
        """Add an array with the ``label`` and log ``score`` of every class, in tie-breaking order.

        Model size determines only the execution strategy and never affects the result.
        """
        entries_df = with_column_evaluated_once(df, "_entries", col("features.entries"))
        if self._shipped is not None:
            scored_df = entries_df.withColumn(
                "_scores", transform(self._shipped, _class_score)
            )
        else:
            scored_df = (
                self._scan_scores(entries_df)
                if df.isStreaming
                else self._join_scores(entries_df)
            )
        return scored_df.drop("_entries").withColumnRenamed("_scores", out)

    @cached_property
    def _shipped(self) -> Column | None:
        """The classes and their weights as a literal in tie-breaking order, or None if over the broadcast limit."""
        weights = sort_array(collect_list(struct("feature", "log_weight")))[
            "log_weight"
        ]
        model_df = (
            self.weights.limit(self._max_shipped + 1)
            .groupBy("label", "priority", "log_prior")
            .agg(weights.alias("weights"))
            .agg(
                _collect_by_priority("log_prior", "weights").alias("classes"),
                F.sum(size("weights")).alias("size"),
            )
        )
        classes_json, num_weights = model_df.select(to_json("classes"), "size").first()
        if num_weights is not None and num_weights > self._max_shipped:
            return None
        return from_json(lit(classes_json), model_df.schema["classes"].dataType)

    def _join_scores(self, df: DataFrame) -> DataFrame:
        """Add ``_scores`` by joining the entries of each distinct vector with their weights."""
        keyed_df = materialize(
            df.withColumn("_vector_id", unhex(sha2(to_json("_entries"), 256)))
        )
        distinct_vectors_df = keyed_df.select("_vector_id", "_entries").distinct()
        entries_df = distinct_vectors_df.select(
            "_vector_id", inline(_with_bias(col("_entries")))
        )
        priors_df = self.weights.where(col("feature") == 0).withColumns(
            {"feature": lit(_BIAS_FEATURE_INDEX), "log_weight": col("log_prior")}
        )
        scores_df = (
            entries_df.join(
                materialize(self.weights.unionByName(priors_df)),
                col("index") == col("feature"),
            )
            .groupBy("_vector_id", "label", "priority")
            .agg(F.sum(col("value") * col("log_weight")).alias("score"))
            .groupBy("_vector_id")
            .agg(_collect_by_priority("score").alias("_scores"))
        )
        return keyed_df.join(materialize(scores_df), "_vector_id", "left").drop(
            "_vector_id"
        )

    def _scan_scores(self, df: DataFrame) -> DataFrame:
        """Add ``_scores`` to a streaming DataFrame.

        The stream cannot be re-aggregated, so each task reads the weights it needs from a materialized table.
        """
        spark = df.sparkSession
        path = new_scratch_path(df.sparkSession)
        classes_df = self.weights.where(col("feature") == 0)
        ranked_df = rank_all(
            classes_df.select("label", "priority", "log_prior"),
            [desc("priority"), "label"],
        )
        indexed_weights_df = self.weights.join(
            ranked_df.select("label", "place"), "label"
        )
        materialize(
            indexed_weights_df.select("feature", "place", "log_weight").orderBy(
                "feature"
            ),
            path,
        )
        labels, priors = (
            ranked_df.orderBy("place")
            .select("label", "log_prior")
            .toArrow()
            .combine_chunks()
            .columns
        )
        weights_uri = SharedPath(spark, path).qualified()

        @arrow_udf(
            ArrayType(ranked_df.selectExpr("label", "log_prior AS score").schema)
        )
        def score_batch(entry_lists: pa.Array) -> pa.Array:
            filesystem, root = resolve_task_filesystem(weights_uri)
            indices, values = entry_lists.flatten().flatten()
            entries = pa.table(
                {
                    "row": entry_lists.value_parent_indices(),
                    "feature": indices,
                    "value": values,
                }
            )
            scores = np.tile(priors.to_numpy(), (len(entry_lists), 1))
            feature_filter = dataset.field("feature").isin(indices.unique())
            for weights in dataset.dataset(root, filesystem=filesystem).to_batches(
                filter=feature_filter
            ):
                terms = entries.join(
                    pa.table(weights), "feature", join_type="inner"
                ).to_pandas()
                np.add.at(
                    scores,
                    (terms["row"], terms["place"] - 1),
                    terms["value"] * terms["log_weight"],
                )
            repeated_labels = labels.chunk(0).take(np.arange(scores.size) % len(labels))
            pairs = pa.StructArray.from_arrays(
                [repeated_labels, scores.ravel()], ["label", "score"]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, scores.size + 1, len(labels), dtype=np.int32), pairs
            )

        return df.withColumn("_scores", score_batch("_entries"))


def _class_score(candidate: Column) -> Column:
    score = aggregate(
        "_entries",
        candidate["log_prior"],
        lambda acc, entry: acc + entry["value"] * candidate["weights"][entry["index"]],
    )
    return struct(candidate["label"].alias("label"), score.alias("score"))


def _collect_by_priority(*columns: str) -> Column:
    return sort_array(
        collect_list(struct((-col("priority")).alias("order"), "label", *columns))
    )


def _with_bias(entries: Column) -> Column:
    return concat(array(vectors.make_entry(lit(_BIAS_FEATURE_INDEX), lit(1))), entries)
