"""Explicit content classifier for passages, trained on ``(passage, snippet_text, class_name)`` snippets."""

from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit

from emberline.functions.sampling import DEFAULT_SEED, deterministic_uniform
from emberline.functions.text import clean_text
from emberline.operators.features import hash_terms
from emberline.operators.frames import create_small_dataframe
from emberline.operators.metrics import accuracy_and_weighted_f1
from emberline.operators.naive_bayes import NaiveBayesModel, count_features
from emberline.operators.splitting import train_test_split
from emberline.operators.tuning import run_trials
from emberline.workspace import materialize

# Class labels, number of hash buckets, Naive Bayes smoothing and fraction of passages used for training.
CLASSES = ("MAYBE", "NO", "YES")
NUM_FEATURES = 4096
SMOOTHING = 0.1
TRAIN_RATIO = 0.75
# Hyperparameter grid and number of folds for cross-validation on the training passages.
PARAM_GRID = {"buckets": (2048, 4096), "smoothing": (0.1, 1.0)}
NUM_FOLDS = 3


def is_rated() -> Column:
    """Return whether a snippet's class exactly matches one of ``CLASSES``; never null."""
    return coalesce(col("class_name").isin(*CLASSES), lit(False))


def with_features(snippets: DataFrame, buckets: int = NUM_FEATURES) -> DataFrame:
    """Add hashed term frequencies of the cleaned text. Text with no tokens counts as a single empty token."""
    cleaned = snippets.withColumn(
        "_cleaned", coalesce(clean_text("snippet_text"), lit(""))
    )
    return hash_terms(cleaned, "_cleaned", buckets).drop("_cleaned")


def examples(snippets: DataFrame, buckets: int = NUM_FEATURES) -> DataFrame:
    """Return the snippets that have a valid class, with ``features`` and the class as ``label``."""
    return with_features(snippets.filter(is_rated()), buckets).withColumn(
        "label", col("class_name")
    )


def from_counts(
    counts: DataFrame, buckets: int = NUM_FEATURES, smoothing: float = SMOOTHING
) -> NaiveBayesModel:
    """Build the classifier from the feature counts of ``examples``. Ties resolve to the more frequent class."""
    return NaiveBayesModel.from_counts(counts, buckets, smoothing, prefer_common=True)


def fit(snippets: DataFrame) -> NaiveBayesModel:
    """Train the classifier on all snippets with a valid label."""
    return from_counts(count_features(examples(snippets)))


def predict_holdout(
    snippets: DataFrame, train_ratio: float = TRAIN_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on ``train_ratio`` of the passages and add a ``prediction`` to the held-out examples."""
    train, test = train_test_split(snippets, ["passage"], train_ratio, seed)
    return fit(train).predict(examples(test))


def predict_unrated(snippets: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Return ``prediction`` and ``probability`` for each distinct passage and text without a valid label."""
    unrated = snippets.filter(~is_rated()).select("passage", "snippet_text").distinct()
    return model.predict(with_features(unrated))


def cross_validate(
    snippets: DataFrame, model_path: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Search ``PARAM_GRID`` by mean weighted F1 across folds, then refit on all training passages and save the model.

    Returns one row per parameter combination and fold. Only the best combination is evaluated on the held-out
    passages; ties resolve to the first in grid order. Text is cleaned and hashed once per bucket count.
    """
    fold_column = floor(
        deterministic_uniform("passage", seed=seed) * (NUM_FOLDS / TRAIN_RATIO)
    ).alias("fold")
    hashed = {
        buckets: materialize(
            examples(snippets, buckets).select("label", "features", fold_column)
        )
        for buckets in PARAM_GRID["buckets"]
    }

    def fit_excluding_fold(
        buckets: int, smoothing: float, fold: int
    ) -> NaiveBayesModel:
        train = hashed[buckets].filter(
            (col("fold") < NUM_FOLDS) & (col("fold") != fold)
        )
        return from_counts(count_features(train), buckets, smoothing)

    def evaluate(model: NaiveBayesModel, buckets: int, fold: int):
        return accuracy_and_weighted_f1(
            model.predict(hashed[buckets].filter(col("fold") == fold))
        ).first()

    def validate_fold(buckets: int, smoothing: float, fold: int) -> tuple[int, float]:
        metrics = evaluate(fit_excluding_fold(buckets, smoothing, fold), buckets, fold)
        return metrics.n, metrics.weighted_f1 or 0.0

    trial_results = run_trials(
        snippets.sparkSession, PARAM_GRID | {"fold": range(NUM_FOLDS)}, validate_fold
    )
    trials = {tuple(trial.settings.values()): trial for trial in trial_results}
    mean_f1 = {
        params: fmean(trials[*params, fold].score for fold in range(NUM_FOLDS))
        for params in product(*PARAM_GRID.values())
    }
    best_params = max(mean_f1, key=lambda params: round(mean_f1[params], 9))
    model = fit_excluding_fold(*best_params, NUM_FOLDS).save(model_path)
    accuracy = (
        None
        if model.weights.isEmpty()
        else evaluate(model, best_params[0], NUM_FOLDS).accuracy
    )
    rows = [
        (
            *key,
            trial.rows,
            trial.score,
            mean_f1[key[:2]],
            *((True, accuracy) if key[:2] == best_params else (False, None)),
        )
        for key, trial in trials.items()
    ]
    return create_small_dataframe(
        snippets.sparkSession,
        rows,
        "buckets int, smoothing double, fold int, validation_rows bigint, "
        "weighted_f1 double, mean_f1 double, best boolean, accuracy double",
    )
