"""Movie recommender: evaluation, hyperparameter tuning and top-k recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
)

from emberline.functions.sampling import DEFAULT_SEED, deterministic_uniform
from emberline.functions.vectors import dot
from emberline.operators.als import FactorModel, RatingMatrix, solve_factors
from emberline.operators.frames import create_small_dataframe, union_named_tables
from emberline.operators.movies import current_catalogue, build_title_lists, with_titles
from emberline.operators.ratings import RATING_KEY_COLUMNS
from emberline.operators.recommend import top_movies
from emberline.operators.tuning import SearchResult, Trial, select_best_trial
from emberline.workspace import materialize

TRAIN_RATIO = 0.9
# Tuning fits on 90% of the training ratings and validates on the remaining 10%.
FITTING_RATIO = 0.81


def with_split_value(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add the ``draw`` column that assigns each rating to a split. The value is deterministic per user and movie."""
    return ratings.withColumn(
        "draw", deterministic_uniform(*RATING_KEY_COLUMNS, seed=seed)
    )


class RatingExperiment:
    """A split of the ratings into ``train`` and ``held_out`` sets for fitting and comparing models.

    ``ratings`` is the materialized output of ``with_split_value``; each subset is a filter on it.
    ``seed`` controls random initialization, and ``solver_options`` are passed to ``RatingMatrix``.
    """

    def __init__(self, ratings: DataFrame, seed: int = DEFAULT_SEED, **solver_options):
        def select_split(lower: float, upper: float) -> DataFrame:
            return ratings.filter((col("draw") >= lower) & (col("draw") < upper)).drop(
                "draw"
            )

        self._seed, self._solving = seed, solver_options
        self.train = select_split(0, TRAIN_RATIO)
        self.held_out = select_split(TRAIN_RATIO, 1)
        self._fitting = select_split(0, FITTING_RATIO)
        self._validation = select_split(FITTING_RATIO, TRAIN_RATIO)

    def fit(self, path: str | None = None, **params) -> FactorModel:
        """Fit a model on all training ratings and save it to ``path``."""
        return RatingMatrix(self.train, **self._solving).fit(
            **params, seed=self._seed, path=path
        )

    def try_settings(self) -> list[Trial]:
        """Compute the validation RMSE for each combination in ``als.PARAM_GRID``. Held-out ratings are not used."""
        return RatingMatrix(self._fitting, **self._solving).try_settings(
            self._validation, seed=self._seed
        )

    def tune(self, path: str | None = None) -> SearchResult:
        """Select the parameters with the lowest validation RMSE and refit on all training ratings."""
        trials = self.try_settings()
        best_trial = select_best_trial(trials, min)
        return SearchResult(trials, best_trial, self.fit(path, **best_trial.settings))

    def search_report(self, search_result: SearchResult) -> DataFrame:
        """Report each trial's validation RMSE and the test RMSE of the refitted best model."""
        _, test_rmse = search_result.model.error(self.held_out)
        return create_small_dataframe(
            self.held_out.sparkSession,
            search_result.as_rows(test_rmse),
            "factors int, iterations int, regularisation double, "
            "validation_rows bigint, validation_rmse double, best boolean, test_rmse double",
        )


def recommend_with_titles(
    model: FactorModel,
    movies: DataFrame,
    user_ids: Sequence[int] | None = None,
    top_k: int = 10,
) -> DataFrame:
    """Return ``(user_id, recommendations)`` for the model's users, optionally filtered to ``user_ids``.

    Movies the user has already rated are included. Movies missing from the catalogue are dropped from the list.
    """
    known_users = (
        model.users
        if user_ids is None
        else model.users.filter(col("user_id").isin(*user_ids))
    )
    # The factors are single precision, so any extra digits in the score would be noise.
    recommendations = top_movies(known_users, model.movies, top_k).withColumn(
        "score", col("score").cast("float")
    )
    joined = known_users.join(
        build_title_lists(recommendations, movies), "user_id", "left"
    )
    return joined.select(
        "user_id", coalesce("entries", array()).alias("recommendations")
    )


def recommend_unseen(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the top catalogue movies that each user has not rated, with title and year."""
    catalogue = materialize(
        current_catalogue(movies).select("movie_id", "title", "year")
    )
    candidates = materialize(model.movies.join(catalogue, "movie_id", "left_semi"))
    return with_titles(
        top_movies(model.users, candidates, top_k, exclude=ratings), catalogue
    )


def refresh_model(
    model: FactorModel, ratings: DataFrame, cutoff: int, top_k: int = 10
) -> DataFrame:
    """Fold the full materialized ``ratings`` into a model trained on those before ``cutoff``, without retraining.

    Movie factors stay fixed. Factors are recomputed only for users with newer ratings, using all their ratings of
    known movies. Returns one ``(side, id, ratings, is_new, weights, top_movies)`` row per user and per movie.
    """
    is_before_cutoff = col("rated_at") < cutoff
    changed_users = materialize(
        ratings.filter(~is_before_cutoff).select("user_id").distinct()
    )
    rank_row = model.movies.select(size("factors")).first()
    updated_factors = solve_factors(
        ratings.join(changed_users, "user_id"), model.movies, *(rank_row or ())
    )
    users = materialize(
        model.users.join(changed_users, "user_id", "left_anti").union(updated_factors)
    )

    ratings_by_user = ratings.join(model.movies.select("movie_id"), "movie_id").groupBy(
        "user_id"
    )
    user_stats = ratings_by_user.agg(
        count("*").alias("ratings"), (count_if(is_before_cutoff) == 0).alias("is_new")
    )
    ranked_movie_ids = sort_array(collect_list(struct("place", "movie_id")))[
        "movie_id"
    ].alias("top_movies")
    recommendations = (
        top_movies(users, model.movies, top_k).groupBy("user_id").agg(ranked_movie_ids)
    )
    movie_stats = (
        ratings.filter(is_before_cutoff)
        .groupBy("movie_id")
        .agg(count("*").alias("ratings"), lit(False).alias("is_new"))
    )
    factor_tables = {
        "user": users.join(user_stats, "user_id")
        .join(recommendations, "user_id")
        .withColumnRenamed("user_id", "id"),
        "movie": model.movies.join(movie_stats, "movie_id").withColumnRenamed(
            "movie_id", "id"
        ),
    }
    weights = col("factors").cast("array<double>").alias("weights")
    return union_named_tables(factor_tables, "side").select(
        "side", "id", "ratings", "is_new", weights, "top_movies"
    )


def find_similar_movies(
    model: FactorModel, movies: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return ``(movie_id, place, similar_id, title, similarity)`` for each movie's top matches by cosine similarity.

    A zero factor vector has similarity 0 with all others. Movies missing from the catalogue have a null title.
    """
    with_norms = model.movies.withColumn(
        "length", sqrt(dot(col("factors"), col("factors")))
    )
    normalized = transform(
        "factors", lambda x: coalesce(try_divide(x, col("length")), lit(0.0))
    )
    unit_vectors = with_norms.select("movie_id", normalized.alias("factors"))
    self_pairs = unit_vectors.selectExpr("movie_id AS user_id", "movie_id")
    matches = materialize(
        top_movies(
            unit_vectors.toDF("user_id", "factors"),
            unit_vectors,
            top_k,
            exclude=self_pairs,
        )
    )
    joined = matches.join(
        materialize(current_catalogue(movies).select("movie_id", "title")),
        "movie_id",
        "left",
    )
    return joined.select("user_id", "place", "movie_id", "title", "score").toDF(
        "movie_id", "place", "similar_id", "title", "similarity"
    )
