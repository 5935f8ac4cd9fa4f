"""Parse the movie catalogue from ``id::Title (year)::Genre|Genre`` lines and build reports from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from emberline.functions.fields import (
    parse_integer,
    format_plain_decimal,
    split_record,
    split_drop_trailing_empty,
)
from emberline.operators.faults import get_valid_rows
from emberline.operators.frames import get_latest_per_key, with_column_evaluated_once
from emberline.operators.ranking import top_per_group
from emberline.workspace import materialize

UNKNOWN_YEAR = -1
# Matches the release year at the end of a title.
_YEAR_PATTERN = r" \(([0-9]{4})\)\z"


def title_without_year(full_title: Column) -> Column:
    """Strip the trailing year, if any, from a title: ``Up (Again) (1999)`` becomes ``Up (Again)``."""
    return regexp_replace(full_title, _YEAR_PATTERN, "")


def release_year(full_title: Column) -> Column:
    """Extract the trailing year from a title, defaulting to ``UNKNOWN_YEAR``."""
    digits = regexp_extract(full_title, _YEAR_PATTERN, 1)
    return when(digits == "", UNKNOWN_YEAR).otherwise(digits.cast("int"))


def split_genres(genres: Column) -> Column:
    """Split a ``|``-delimited string into an array, dropping trailing empty elements."""
    return split_drop_trailing_empty(genres, r"\|", "|")


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``movie_id``, ``title``, ``year``, ``genres`` and ``fault``.

    For invalid rows, ``fault`` is ``field_count`` or ``movie_id``.
    """
    split_df = with_column_evaluated_once(
        lines_df, "_fields", split_record(col("line"), "::")
    )
    fields = when(size("_fields") == 3, col("_fields"))
    movie_id = parse_integer(fields[0])
    columns = {
        "movie_id": movie_id,
        "title": title_without_year(fields[1]),
        "year": release_year(fields[1]),
        "genres": split_genres(fields[2]),
        "fault": when(fields.isNull(), "field_count").when(
            movie_id.isNull(), "movie_id"
        ),
    }
    return split_df.withColumns(columns).drop("_fields")


def to_movies(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed columns, without deduplicating IDs. Columns other than ``line`` are preserved."""
    return get_valid_rows(parse_movies(lines_df))


def current_catalogue(movies: DataFrame) -> DataFrame:
    """Deduplicate movies by ``movie_id``, keeping the row with the highest ``line_id``."""
    catalogue_df = movies.select("movie_id", "title", "year", "genres", "line_id")
    return get_latest_per_key(catalogue_df, ["movie_id"], ["line_id"])


def genre_stats(ratings_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(genre, year, ratings, movies, mean_rating)``. A rating counts once for each genre of its movie.

    Ratings are pre-aggregated by movie, so the join is one-to-one.
    """
    movie_totals_df = ratings_df.groupBy("movie_id").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    genre = explode(array_distinct(array_remove("genres", "")))
    return (
        movie_totals_df.join(current_catalogue(movies), "movie_id")
        .withColumn("genre", genre)
        .groupBy("genre", "year")
        .agg(
            F.sum("n").alias("ratings"),
            count("*").alias("movies"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )


def top_rated_per_user(ratings_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each user's ``top_n`` highest ratings as ``(user_id, place, movie_id, score)``."""
    top_rated_df = top_per_group(
        ratings_df, ["user_id"], [desc("rating"), "movie_id", "line_id"], top_n
    )
    return top_rated_df.select(
        "user_id", "place", "movie_id", col("rating").alias("score")
    )


def format_list_entry(title: Column, year: Column, score: Column) -> Column:
    """Format an entry as ``Title (year) - score``, or return null if any input is null."""
    return concat(
        title, lit(" ("), year.cast("string"), lit(") - "), format_plain_decimal(score)
    )


def with_titles(
    rankings_df: DataFrame,
    movies: DataFrame,
    columns: Sequence[str] = ("title", "year"),
) -> DataFrame:
    """Join catalogue ``columns`` to the rankings, with one row per catalogue match. Unknown movies are dropped.

    The rankings are materialized first because popular movies appear in most users' lists and are hot join keys.
    """
    enriched_df = materialize(rankings_df).join(
        movies.select("movie_id", *columns), "movie_id"
    )
    return enriched_df.select("user_id", "place", "movie_id", *columns, "score")


def build_title_lists(rankings_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(user_id, entries)`` with each user's formatted movies, sorted by rank and then catalogue line."""
    entry = format_list_entry(col("title"), col("year"), col("score")).alias("entry")
    sorted_entries = sort_array(collect_list(struct("place", "line_id", entry)))
    enriched_df = with_titles(rankings_df, movies, ["title", "year", "line_id"])
    return enriched_df.groupBy("user_id").agg(sorted_entries["entry"].alias("entries"))
