"""Ratings and recommendations over the archived ``rating_lines`` and ``movie_lines (line_id, line)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.sampling import DEFAULT_SEED
from emberline.jobs import ingest, movie_recommender
from emberline.jobs.merge import CurrentCatalogue, CurrentRatings, backfill
from emberline.models import recommender
from emberline.operators import splitting
from emberline.operators.als import RatingMatrix
from emberline.operators.faults import get_rejected_rows
from emberline.operators.movies import (
    top_rated_per_user,
    genre_stats,
    build_title_lists,
    to_movies,
)
from emberline.operators.ratings import (
    RATING_KEY_COLUMNS,
    baseline_errors,
    parse_ratings,
    to_ratings,
)
from emberline.operators.recommend import top_movies
from emberline.sources.restore import restore_lines, restore_ordered_lines
from emberline.sources.tables import read_table
from emberline.workspace import materialize, output_folder

# The start of November 2023, in epoch seconds.
REFRESH_CUTOFF = 1_698_796_800


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_ratings(read_table(spark, data_dir, "rating_lines"))


def _materialize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _read_ratings(spark, data_dir).select(*RATING_KEY_COLUMNS, "rating")
    )


def _build_rating_experiment(
    spark: SparkSession, data_dir: str
) -> recommender.RatingExperiment:
    return recommender.RatingExperiment(
        materialize(
            recommender.with_split_value(
                _read_ratings(spark, data_dir).drop("rated_at")
            )
        )
    )


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_movies(read_table(spark, data_dir, "movie_lines"))


def ingest_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the ratings to a typed table, quarantine invalid lines, and return the table."""
    folder = output_folder(spark, "ratings", folder)
    return ingest.ingest_ratings(
        read_table(spark, data_dir, "rating_lines"), folder
    ).table


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that would fail ``jobs.ingest.ingest_ratings(strict=True)``, with its first error."""
    rejected = get_rejected_rows(
        parse_ratings(read_table(spark, data_dir, "rating_lines"))
    )
    return rejected.selectExpr("line_id", "line", "fault AS reason")


def ingest_movies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the catalogue to a typed table, quarantine invalid lines, and return the table."""
    folder = output_folder(spark, "movies", folder)
    return ingest.ingest_movies(
        read_table(spark, data_dir, "movie_lines"), folder
    ).table


def ratings_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the ratings in batches and return the latest rating per user and movie."""
    folder = output_folder(spark, "current-ratings", folder)
    target_table = CurrentRatings(spark, folder)
    backfill(
        target_table, read_table(spark, data_dir, "rating_lines"), arrival="line_id"
    )
    return target_table.read()


def movie_catalogue_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the catalogue in batches and return the latest record per movie."""
    folder = output_folder(spark, "current-catalogue", folder)
    target_table = CurrentCatalogue(spark, folder)
    backfill(
        target_table, read_table(spark, data_dir, "movie_lines"), arrival="line_id"
    )
    return target_table.read()


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, movie count and mean rating per genre and release year."""
    return genre_stats(_read_ratings(spark, data_dir), _read_movies(spark, data_dir))


def titled_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 highest-rated movies as a list of formatted titles."""
    return build_title_lists(
        top_rated_per_user(_read_ratings(spark, data_dir)),
        _read_movies(spark, data_dir),
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    ratio: float = recommender.TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each rating to the ``train`` or ``test`` split, deterministically by seed, user and movie."""
    return splitting.with_side(
        _read_ratings(spark, data_dir), RATING_KEY_COLUMNS, ratio, seed
    ).select("line_id", *RATING_KEY_COLUMNS, "side")


def rating_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of the mean-rating baselines that a recommender should outperform."""
    experiment = _build_rating_experiment(spark, data_dir)
    return baseline_errors(experiment.train, experiment.held_out)


def als_factors(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Fit and save the user and movie latent factor vectors, and return their entries."""
    folder = output_folder(spark, "factors", folder)
    matrix = RatingMatrix(_materialize_ratings(spark, data_dir))
    return matrix.fit(seed=seed, path=folder).weights(matrix.ratings)


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout rating whose user and movie both appear in the training set."""
    experiment = _build_rating_experiment(spark, data_dir)
    return experiment.fit().predict(experiment.held_out)


def als_tuned(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare eight hyperparameter sets by validation error; refit, save and evaluate the best on the holdout set."""
    folder = output_folder(spark, "best-factors", folder)
    experiment = _build_rating_experiment(spark, data_dir)
    return experiment.search_report(experiment.tune(folder))


def recommend_all_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return each user's top 10 recommendations, saving the model factors alongside them."""
    folder = output_folder(spark, "recommendations", folder)
    model = RatingMatrix(_materialize_ratings(spark, data_dir)).fit(
        path=f"{folder}/model"
    )
    return materialize(top_movies(model.users, model.movies), f"{folder}/picks")


def recommend_unseen(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the model factors and recommend 10 catalogue movies each user has not yet rated, with titles."""
    folder = output_folder(spark, "factors", folder)
    matrix = RatingMatrix(_materialize_ratings(spark, data_dir))
    model = matrix.fit(path=folder)
    return recommender.recommend_unseen(
        model, matrix.ratings, _read_movies(spark, data_dir)
    )


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings and return the recommender job's list of titles for every user."""
    model = RatingMatrix(_materialize_ratings(spark, data_dir)).fit()
    return recommender.recommend_with_titles(model, _read_movies(spark, data_dir))


def recommender_refresh_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = REFRESH_CUTOFF,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Save a model fit on ratings before ``cutoff``, then write factors and recommendations refreshed with the rest."""
    folder = output_folder(spark, "refreshed-recommender", folder)
    ratings = materialize(_read_ratings(spark, data_dir).drop("line_id"))
    model = RatingMatrix(ratings.filter(col("rated_at") < cutoff)).fit(
        seed=seed, path=f"{folder}/model"
    )
    return materialize(
        recommender.refresh_model(model, ratings, cutoff), f"{folder}/refreshed"
    )


def similar_movies_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the 10 most similar movies for each rated movie, with titles, alongside the model factors."""
    folder = output_folder(spark, "similar-movies", folder)
    model = RatingMatrix(_materialize_ratings(spark, data_dir)).fit(
        path=f"{folder}/model"
    )
    return materialize(
        recommender.find_similar_movies(model, _read_movies(spark, data_dir)),
        f"{folder}/lists",
    )


def movie_recommender_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return recommended titles for the job's default users and the holdout error, from the restored text files."""
    ratings_path = restore_lines(read_table(spark, data_dir, "rating_lines"))
    movies_path = restore_ordered_lines(read_table(spark, data_dir, "movie_lines"))
    return movie_recommender.run(spark, ratings_path, movies_path, folder=folder)
