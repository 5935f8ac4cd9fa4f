"""Train a recommender on ratings, report its holdout error, and recommend movie titles for selected users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.jobs.command import init_job, output_report, build_report_parser
from emberline.jobs.ingest import ingest_movies
from emberline.models.recommender import (
    RatingExperiment,
    recommend_with_titles,
    with_split_value,
)
from emberline.operators.als import DEFAULT_SOLVER, SOLVERS
from emberline.operators.ratings import parse_ratings
from emberline.operators.tuning import select_best_trial
from emberline.sources.files import read_lines, read_numbered_lines
from emberline.sources.sinks import write_with_quarantine
from emberline.workspace import output_folder

# User ids to generate recommendations for when none are specified.
DEFAULT_USERS = (456, 234, 101, 23)


def run(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    users: Sequence[int] = DEFAULT_USERS,
    count: int = 10,
    folder: str | None = None,
    **solving,
) -> DataFrame:
    """Return ``(user_id, recommendations, scored, rmse)`` for the ``users`` present in the training set.

    Movies missing from the catalogue are dropped from the recommendations. Prints the number of invalid lines
    and the best grid search hyperparameters; the recommendations use the default hyperparameters. The parsed
    tables, their quarantined lines and the model are written to ``folder``. ``solving`` holds solver options for
    ``RatingMatrix``.
    """
    folder = output_folder(spark, "recommender", folder)
    ratings = write_with_quarantine(
        with_split_value(parse_ratings(read_lines(spark, ratings_path))),
        f"{folder}/ratings",
    )
    movies = ingest_movies(read_numbered_lines(spark, movies_path), f"{folder}/movies")
    print(
        f"Set aside {ratings.quarantine.count()} rating and {movies.quarantine.count()} movie lines in {folder}"
    )

    experiment = RatingExperiment(ratings.table, **solving)
    best_trial = select_best_trial(experiment.try_settings(), min)
    print(
        f"Best settings: {best_trial.settings}, with a validation error of {best_trial.score}"
    )

    model = experiment.fit(f"{folder}/model")
    num_scored, rmse = model.error(experiment.held_out)
    metrics = {
        "scored": lit(num_scored).cast("bigint"),
        "rmse": lit(rmse).cast("double"),
    }
    return recommend_with_titles(model, movies.table, users, count).withColumns(metrics)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("movie-recommender", __doc__)
    parser.add_argument("ratings_path")
    parser.add_argument("movies_path")
    parser.add_argument("--users", type=int, nargs="+", default=DEFAULT_USERS)
    parser.add_argument("--count", type=int, default=10, help="the length of each list")
    parser.add_argument(
        "--store", help="a new folder for the typed tables, the bad lines and the model"
    )
    parser.add_argument(
        "--solver",
        choices=SOLVERS,
        default=DEFAULT_SOLVER,
        help="joins suits very active ids",
    )
    parser.add_argument(
        "--blocks", type=int, help="the number of tasks of the mllib solver"
    )
    spark, args = init_job(parser, argv)
    solver_options = {"solver": args.solver, "blocks": args.blocks}
    report = run(
        spark,
        args.ratings_path,
        args.movies_path,
        args.users,
        args.count,
        args.store,
        **solver_options,
    )
    output_report(report, args.output, order=["user_id"])
