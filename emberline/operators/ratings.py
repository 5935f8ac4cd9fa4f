"""Parse movie ratings from ``user::movie::rating::time`` lines and evaluate baseline predictors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    size,
    struct,
    when,
)

from emberline.functions.fields import parse_decimal, parse_integer, split_record
from emberline.operators.faults import get_valid_rows
from emberline.operators.frames import get_latest_per_key, with_column_evaluated_once
from emberline.operators.metrics import root_mean_squared_error
from emberline.workspace import materialize

RATING_KEY_COLUMNS = ("user_id", "movie_id")


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``user_id``, ``movie_id``, ``rating``, ``rated_at`` and ``fault``.

    For invalid rows, ``fault`` is ``field_count`` or the name of the first field that fails numeric parsing.
    """
    fields = col("_fields")
    values = {
        "user_id": parse_integer(get(fields, 0)),
        "movie_id": parse_integer(get(fields, 1)),
        "rating": parse_decimal(get(fields, 2)),
        "rated_at": parse_integer(get(fields, 3), "bigint"),
    }
    record = when(
        size(fields) == 4,
        struct(*(value.alias(name) for name, value in values.items())),
    )
    split_df = lines_df.withColumn("_fields", split_record(col("line"), "::"))
    columns = {name: col("_record")[name] for name in values}
    error_code = coalesce(
        when(col("_record").isNull(), "field_count"),
        *(when(value.isNull(), name) for name, value in columns.items()),
    )
    parsed_df = with_column_evaluated_once(split_df, "_record", record).withColumns(
        {**columns, "fault": error_code}
    )
    return parsed_df.drop("_fields", "_record")


def to_ratings(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed columns. Columns other than ``line`` are preserved."""
    return get_valid_rows(parse_ratings(lines_df))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie, breaking timestamp ties by highest ``line_id``."""
    return get_latest_per_key(
        ratings.select(*RATING_KEY_COLUMNS, "rating", "rated_at", "line_id"),
        RATING_KEY_COLUMNS,
        ["rated_at", "line_id"],
    )


def baseline_errors(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return ``(baseline, scored, dropped, rmse)`` for the ``overall``, ``user`` and ``movie`` mean baselines.

    As with a matrix factorization model, only users and movies present in the training data are evaluated.
    """
    aggregations = [F.sum("rating").alias("total"), count("*").alias("ratings")]
    mean_rating = col("total") / col("ratings")
    user_totals_df = materialize(train_df.groupBy("user_id").agg(*aggregations))
    movie_totals_df = materialize(train_df.groupBy("movie_id").agg(*aggregations))
    global_mean = movie_totals_df.select(F.sum("total") / F.sum("ratings")).scalar()

    scored_df = test_df.join(
        user_totals_df.select("user_id", mean_rating.alias("user")), "user_id", "left"
    )
    scored_df = scored_df.join(
        movie_totals_df.select("movie_id", mean_rating.alias("movie")),
        "movie_id",
        "left",
    )
    is_scorable = col("user").isNotNull() & col("movie").isNotNull()
    baselines = {"overall": global_mean, "user": col("user"), "movie": col("movie")}
    metrics_df = scored_df.agg(
        count_if(is_scorable).alias("scored"),
        count_if(~is_scorable).alias("dropped"),
        *(
            root_mean_squared_error(col("rating"), when(is_scorable, prediction)).alias(
                name
            )
            for name, prediction in baselines.items()
        ),
    )
    per_baseline_df = metrics_df.unpivot(
        ["scored", "dropped"], list(baselines), "baseline", "rmse"
    )
    return per_baseline_df.select("baseline", "scored", "dropped", "rmse")
