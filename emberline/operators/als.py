"""Matrix factorisation of ``(user_id, movie_id, rating)`` ratings by alternating least squares (ALS).

Callers choose between two solvers for the same loss. ``mllib`` is faster, but holds all ratings of a
user or movie in a single task. ``joins`` pre-aggregates each id's normal equations before the shuffle, so it
suits skewed data where one id has tens of millions of ratings. The solvers use different random initializations.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from emberline.filesystem import SharedPath
from emberline.functions.sampling import DEFAULT_SEED
from emberline.functions.vectors import dot
from emberline.operators.frames import create_small_dataframe, union_named_tables
from emberline.operators.metrics import regression_error
from emberline.operators.ratings import RATING_KEY_COLUMNS
from emberline.operators.tuning import DEFAULT_PARALLELISM, Trial, run_trials
from emberline.workspace import materialize, new_scratch_path

SOLVERS = ("mllib", "joins")
DEFAULT_SOLVER = "mllib"
RANK, REGULARISATION = 8, 0.1
# Hyperparameter values for grid search.
PARAM_GRID = {"rank": (4, 8), "iterations": (10, 15), "regularisation": (0.1, 0.05)}
# MLlib holds all ratings of a user or movie block in a single task's memory.
MAX_BLOCK_RATINGS = 20_000_000
# Each iteration shuffles a user's factors once per movie block, so only exceed this count when the blocks are full.
MOVIE_BLOCKS = 4


@dataclass(frozen=True)
class FactorModel:
    """Latent factor tables ``users (user_id, factors)`` and ``movies (movie_id, factors)``, stored under ``path``."""

    users: DataFrame
    movies: DataFrame
    path: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a previously fitted model from ``path``."""
        users = spark.read.schema("user_id int, factors array<float>").parquet(
            f"{path}/users"
        )
        movies = spark.read.schema("movie_id int, factors array<float>").parquet(
            f"{path}/movies"
        )
        return cls(users, movies, path)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column. Rows with an unseen user or movie (cold start) are dropped."""
        joined = pairs.join(self.users.toDF("user_id", "_taste"), "user_id")
        joined = joined.join(self.movies.toDF("movie_id", "_traits"), "movie_id")
        return joined.select(
            *pairs.columns, dot(col("_taste"), col("_traits")).alias("prediction")
        )

    def error(self, ratings: DataFrame) -> tuple[int, float | None]:
        """Return the number of ratings the model can score and the RMSE over them."""
        return tuple(regression_error(self.predict(ratings), label="rating").first())

    def weights(self, ratings: DataFrame) -> DataFrame:
        """Return one ``(side, id, factor, ratings, weight)`` row per vector element, with the id's rating count."""

        def explode_factors(factors: DataFrame, key: str) -> DataFrame:
            with_counts = factors.join(
                ratings.groupBy(key).agg(count("*").alias("ratings")), key
            )
            exploded = with_counts.select(
                "*", posexplode("factors").alias("factor", "weight")
            )
            return exploded.select(
                col(key).alias("id"), "factor", "ratings", col("weight").cast("double")
            )

        return union_named_tables(
            {
                "user": explode_factors(self.users, "user_id"),
                "movie": explode_factors(self.movies, "movie_id"),
            },
            "side",
        )


class RatingMatrix:
    """Materialized ratings for fitting any number of models with one of the ``SOLVERS``.

    Every fit rereads the ratings, so pass a materialized table rather than lazy parser output. ``blocks`` is the
    number of user and movie blocks in MLlib's solver; more blocks increase parallelism but also shuffle volume.
    """

    def __init__(
        self,
        ratings: DataFrame,
        solver: str = DEFAULT_SOLVER,
        blocks: int | None = None,
    ):
        if solver not in SOLVERS:
            raise ValueError(
                f"Unknown solver {solver!r}; choose from {', '.join(SOLVERS)}"
            )
        self.ratings = ratings.select(*RATING_KEY_COLUMNS, "rating")
        self._solver = solver
        self._count = self.ratings.count()
        # Factors are shuffled between every pair of blocks, so by default use only as many as the data size requires.
        target_blocks = math.sqrt(self._count) / 250
        min_blocks = self._count / MAX_BLOCK_RATINGS
        self._user_blocks = blocks or math.ceil(max(target_blocks, min_blocks))
        self._movie_blocks = blocks or math.ceil(
            max(min(target_blocks, MOVIE_BLOCKS), min_blocks)
        )

    def fit(
        self,
        rank: int = RANK,
        iterations: int = 10,
        regularisation: float = REGULARISATION,
        seed: int = DEFAULT_SEED,
        path: str | None = None,
    ) -> FactorModel:
        """Fit a model and save it to ``path``, which defaults to a scratch folder.

        Each vector's L2 penalty is ``regularisation`` times its squared norm times its rating count.
        """
        spark = self.ratings.sparkSession
        path = path or new_scratch_path(spark)
        if self._solver == "joins":
            users, movies = _fit_by_joins(
                self.ratings, rank, iterations, regularisation, seed
            )
        elif self._count:
            estimator = ALS(
                rank=rank, maxIter=iterations, regParam=regularisation, seed=seed
            )
            estimator.setParams(userCol="user_id", itemCol="movie_id")
            estimator.setParams(
                numUserBlocks=self._user_blocks, numItemBlocks=self._movie_blocks
            )
            model = estimator.fit(self.ratings)
            users = model.userFactors
            movies = model.itemFactors
        else:
            users = movies = create_small_dataframe(
                spark, [], "id int, features array<float>"
            )
        users.toDF("user_id", "factors").write.parquet(f"{path}/users")
        movies.toDF("movie_id", "factors").write.parquet(f"{path}/movies")
        return FactorModel.load(spark, path)

    def try_settings(
        self,
        validation: DataFrame,
        param_grid: Mapping[str, Sequence] = PARAM_GRID,
        seed: int = DEFAULT_SEED,
        parallelism: int = DEFAULT_PARALLELISM,
    ) -> list[Trial]:
        """Fit every combination in ``param_grid`` and compute its RMSE on the materialized ``validation`` ratings."""
        return run_trials(
            validation.sparkSession,
            param_grid,
            lambda **params: self.fit(**params, seed=seed).error(validation),
            parallelism,
        )


def solve_factors(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    rank: int = RANK,
    regularisation: float = REGULARISATION,
) -> DataFrame:
    """Solve for user factors given fixed movie factors, or vice versa. Ratings without fixed factors are ignored.

    Each id's normal equations are sums over its ratings, so they are partially aggregated before the shuffle.
    """
    join_key = fixed_factors.columns[0]
    (group_key,) = set(RATING_KEY_COLUMNS) - {join_key}
    factor_exprs = [f"double(factors[{index}])" for index in range(rank)]
    upper_triangle = ", ".join(
        f"sum({factor_exprs[row]} * {factor_exprs[column]} + {regularisation * (row == column)}d)"
        for row, column in combinations_with_replacement(range(rank), 2)
    )
    targets = ", ".join(f"sum(rating * {factor_expr})" for factor_expr in factor_exprs)
    agg_exprs = [expr(f"array({upper_triangle}) AS a"), expr(f"array({targets}) AS b")]
    equations = ratings.join(fixed_factors, join_key).groupBy(group_key).agg(*agg_exprs)
    return equations.select(
        group_key,
        arrow_udf(_solve_symmetric_systems, "array<float>")("a", "b").alias("factors"),
    )


def _fit_by_joins(
    ratings: DataFrame, rank: int, iterations: int, regularisation: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie factors. The last two half-steps are stored, so losing an executor reruns only its tasks."""
    spark = ratings.sparkSession
    initial_factors = array(
        [xxhash64(lit(seed), lit(index), "user_id") / 2.0**63 for index in range(rank)]
    )
    paths = [new_scratch_path(spark) for _ in range(2 * iterations + 1)]
    previous = None
    latest = materialize(
        ratings.select("user_id").distinct().withColumn("factors", initial_factors),
        paths[0],
    )
    for step, path in enumerate(paths[1:], 1):
        previous = latest
        latest = materialize(solve_factors(ratings, latest, rank, regularisation), path)
        if step >= 2:
            SharedPath(spark, paths[step - 2]).remove()
    return latest, previous


def _solve_symmetric_systems(upper_triangles: pa.Array, targets: pa.Array) -> pa.Array:
    """Solve a batch of symmetric linear systems."""
    rhs = targets.flatten().to_numpy().reshape(len(targets), -1, 1)
    batch_size, rank, _ = rhs.shape
    lhs = np.empty((batch_size, rank, rank))
    rows, columns = np.triu_indices(rank)
    lhs[:, rows, columns] = lhs[:, columns, rows] = (
        upper_triangles.flatten().to_numpy().reshape(batch_size, -1)
    )
    solutions = np.linalg.solve(lhs, rhs).astype(np.float32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(batch_size + 1, dtype=np.int32) * rank, solutions
    )
