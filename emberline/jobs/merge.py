"""Merge a batch of raw lines into a stored table. The merge is idempotent per batch id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from emberline.jobs.command import init_job, build_job_parser
from emberline.operators import traffic
from emberline.operators.access_log import parse_log, request_day
from emberline.operators.movies import current_catalogue, to_movies
from emberline.operators.ratings import current_ratings, to_ratings
from emberline.sources.batch_table import BatchTable
from emberline.sources.tables import split_into_batches


def _merge_daily_counts(tallies: DataFrame) -> DataFrame:
    return traffic.merge_aggregates(tallies, "day", "endpoint")


class DailyTraffic:
    """Request counts and response sizes per UTC day and endpoint. Late records count toward their event date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, _merge_daily_counts, cluster_by="day")

    def merge(self, lines: DataFrame, batch_id: int | str) -> None:
        """Aggregate a batch of log lines and merge it into the table."""
        parsed = parse_log(lines).withColumn("day", request_day())
        # Invalid lines aggregate into a single row with a null day, so they are also counted exactly once.
        keyed = parsed.withColumn(
            "endpoint", when(col("day").isNotNull(), col("endpoint"))
        )
        self.table.add(traffic.aggregate_requests(keyed, "day", "endpoint"), batch_id)

    def read(self) -> DataFrame:
        """Return ``(day, endpoint, requests, total_size, min_size, max_size)``."""
        return traffic.with_bigint_total(
            self.table.read().filter(col("day").isNotNull())
        )

    def lines_left_out(self) -> int:
        """Return the total number of lines that failed to parse or had no valid timestamp."""
        return (
            self.table.read()
            .filter(col("day").isNull())
            .select(F.sum("requests"))
            .first()[0]
            or 0
        )


class CurrentRatings:
    """The latest rating per user and movie. A late record with an older timestamp does not overwrite it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, current_ratings)

    def merge(self, lines: DataFrame, batch_id: int | str) -> None:
        """Upsert ratings from a batch of ``(line_id, line)`` rows, ignoring invalid lines."""
        self.table.add(current_ratings(to_ratings(lines)), batch_id)

    def read(self) -> DataFrame:
        """Return ``(user_id, movie_id, rating, rated_at, line_id)``."""
        return self.table.read()


class CurrentCatalogue:
    """The latest record per movie. A later line overwrites the entire record."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, current_catalogue)

    def merge(self, lines: DataFrame, batch_id: int | str) -> None:
        """Upsert movies from a batch of ``(line_id, line)`` rows, ignoring invalid lines."""
        self.table.add(current_catalogue(to_movies(lines)), batch_id)

    def read(self) -> DataFrame:
        """Return ``(movie_id, title, year, genres, line_id)``."""
        return self.table.read()


def backfill(
    target: DailyTraffic | CurrentRatings | CurrentCatalogue,
    lines: DataFrame,
    arrival: str,
) -> None:
    """Backfill a new table from archived lines, in batches ordered by the ``arrival`` column.

    Batch boundaries depend on the input, so a table that already contains a batch raises ``FileExistsError``.
    """
    if target.table.has_parts():
        raise FileExistsError(
            "A backfill needs a new table; merge further batches under ids of their own"
        )
    for index, batch in enumerate(split_into_batches(lines, arrival)):
        target.merge(batch, f"backfill-{index}")


KINDS = {
    "daily-traffic": DailyTraffic,
    "ratings": CurrentRatings,
    "movies": CurrentCatalogue,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("merge", __doc__)
    parser.add_argument("kind", choices=KINDS)
    parser.add_argument(
        "batch_path", help="Parquet rows (line_id, line); ids grow from batch to batch"
    )
    parser.add_argument("table_folder")
    parser.add_argument("batch_id")
    spark, args = init_job(parser, argv)
    KINDS[args.kind](spark, args.table_folder).merge(
        spark.read.parquet(args.batch_path), args.batch_id
    )
    print(f"Batch {args.batch_id} is part of {args.table_folder}")
