"""Grid search on a caller-provided validation set.

MLlib's ``TrainValidationSplit`` samples validation rows by position, so its result depends on
the partitioning, and duplicate rows can leak across the train/validation split.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A single fit leaves executors idle between its short stages; concurrent fits improve utilisation.
DEFAULT_PARALLELISM = 4


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination, with its ``score`` and the number of validation ``rows``."""

    settings: dict[str, Any]
    rows: int
    score: float | None


@dataclass(frozen=True)
class SearchResult:
    """All trials, the best trial, and the ``model`` refitted with its hyperparameters."""

    trials: list[Trial]
    best: Trial
    model: Any

    def as_rows(self, test_score: float | None) -> list[tuple]:
        """Return ``(*settings, rows, score, is_best, test_score)`` per trial; only the best gets ``test_score``."""
        rows = []
        for trial in self.trials:
            outcome = (True, test_score) if trial is self.best else (False, None)
            rows.append((*trial.settings.values(), trial.rows, trial.score, *outcome))
        return rows


def run_trials(
    spark: SparkSession,
    grid: Mapping[str, Sequence],
    evaluate: Callable[..., tuple[int, float | None]],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Trial]:
    """Call ``evaluate(**params)``, which returns a row count and score, for every combination in ``grid``."""
    candidates = [dict(zip(grid, values)) for values in product(*grid.values())]
    return run_concurrently(
        spark,
        lambda params: Trial(params, *evaluate(**params)),
        candidates,
        parallelism,
    )


def select_best_trial(trials: Sequence[Trial], selector: Callable = max) -> Trial:
    """Return the first trial with the ``max`` or ``min`` score, or the first trial if none has a score."""
    scored = [trial for trial in trials if trial.score is not None]
    return selector(scored, key=lambda trial: trial.score, default=trials[0])


def run_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    parallelism: int = DEFAULT_PARALLELISM,
) -> list:
    """Call ``func(item)`` for each item, running the Spark jobs concurrently in the caller's job group."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
