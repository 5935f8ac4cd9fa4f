"""Bag-of-words spam classifier for message bodies. Label 0 is spam and 1 is not spam.

Throughout this module, ``texts`` is the output of ``operators.mail.extract_mail_texts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_from_arrays, when

from emberline.functions.sampling import DEFAULT_SEED
from emberline.operators.features import hash_terms
from emberline.operators.mail import NOT_SPAM, SPAM, cast_labels_to_numeric
from emberline.operators.metrics import threshold_curve
from emberline.operators.naive_bayes import NaiveBayesModel
from emberline.operators.splitting import train_test_split

# Class labels, number of hash buckets and fraction of messages used for training.
CLASSES = (SPAM, NOT_SPAM)
NUM_FEATURES = 2048
TRAIN_RATIO = 0.75


def fit(manifest: DataFrame, texts: DataFrame) -> NaiveBayesModel:
    """Train the classifier on manifest rows with a valid label and a non-empty message. Ties resolve to spam.

    Duplicate rows are aggregated into a weight before the join, so each message's terms are processed once per label.
    """
    label_counts = _filter_valid_labels(manifest).groupBy("file_name", "label").count()
    # Force a sort-merge join: Spark estimates size from names or compressed files and would broadcast all term counts.
    examples = label_counts.join(_hash_message_terms(texts).hint("merge"), "file_name")
    return NaiveBayesModel.fit(examples, NUM_FEATURES, weight="count")


def predict_holdout(
    manifest: DataFrame,
    texts: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on ``train_ratio`` of the files and return ``(file_name, label, prediction)`` for the held-out examples.

    The split filters on file name and is pushed down to the scan, so each message is decoded for only one split.
    """
    train, test = train_test_split(texts, ["file_name"], train_ratio, seed)
    predictions = (
        fit(manifest, train)
        .predict(_hash_message_terms(test))
        .select("file_name", "prediction")
    )
    return _filter_valid_labels(manifest).join(predictions.hint("merge"), "file_name")


def evaluate_holdout_thresholds(
    manifest: DataFrame,
    texts: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the ``threshold_curve`` for the held-out examples, using the log odds of spam as the margin.

    The result is empty unless the training set contains both labels.
    """
    train, test = train_test_split(texts, ["file_name"], train_ratio, seed)
    scores_by_label = map_from_arrays("scores.label", "scores.score")
    scored = (
        fit(manifest, train)
        .class_scores(_hash_message_terms(test))
        .withColumn("scores", scores_by_label)
    )
    margins = scored.select(
        "file_name", (col("scores")[SPAM] - col("scores")[NOT_SPAM]).alias("margin")
    )
    examples = _filter_valid_labels(manifest).join(margins.hint("merge"), "file_name")
    return threshold_curve(examples, col("margin"), col("label") == SPAM)


def score_unlabelled(
    manifest: DataFrame, texts: DataFrame, model: NaiveBayesModel
) -> DataFrame:
    """Return ``prediction`` and ``score`` for each non-empty message without a valid label."""
    return model.predict(
        _hash_message_terms(
            texts.join(get_labelled_files(manifest), "file_name", "left_anti")
        )
    )


def classify_messages(texts: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Return ``(file_name, verdict)`` per message: ``spam``, ``not_spam`` or ``no_text``. Supports streaming input."""
    verdict = (
        when(col("msg") == "", "no_text")
        .when(col("prediction") == SPAM, "spam")
        .when(col("prediction") == NOT_SPAM, "not_spam")
    )
    return model.predict(hash_terms(texts, "msg", NUM_FEATURES)).select(
        "file_name", verdict.alias("verdict")
    )


def get_labelled_files(manifest: DataFrame) -> DataFrame:
    """Return the distinct ``file_name`` values that have a valid label."""
    return _filter_valid_labels(manifest).select("file_name").distinct()


def _filter_valid_labels(manifest: DataFrame) -> DataFrame:
    valid = cast_labels_to_numeric(manifest).filter(col("label").isin(*CLASSES))
    return valid.withColumn("label", col("label").cast("int"))


def _hash_message_terms(texts: DataFrame) -> DataFrame:
    return hash_terms(texts.filter(col("msg") != ""), "msg", NUM_FEATURES).select(
        "file_name", "features"
    )
