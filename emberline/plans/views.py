"""Ad hoc SQL over typed views of the archived tables."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.access_log import parse_requests
from emberline.operators.movies import to_movies
from emberline.operators.purchases import to_purchases
from emberline.operators.ratings import to_ratings
from emberline.sources.tables import read_table
from emberline.sql import run_sql

# Summarize each view with its row count and the min and max of its main numeric column.
OVERVIEW = """
    SELECT 'purchases' AS view_name, 'order_total' AS figure, count(*) AS row_count,
           min(order_total) AS smallest, max(order_total) AS largest FROM purchases
    UNION ALL SELECT 'requests', 'content_size', count(*), min(content_size), max(content_size) FROM requests
    UNION ALL SELECT 'ratings', 'rating', count(*), min(rating), max(rating) FROM ratings
    UNION ALL SELECT 'movies', 'year', count(*), min(year), max(year) FROM movies
"""


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = OVERVIEW
) -> DataFrame:
    """Run a SQL statement against the ``purchases``, ``requests``, ``ratings`` and ``movies`` views.

    The views remain registered in the session. Parsing is lazy and limited to the columns a statement uses.
    """
    return run_sql(
        spark,
        statement,
        purchases=to_purchases(read_table(spark, data_dir, "purchase_lines")),
        requests=parse_requests(read_table(spark, data_dir, "access_log")),
        ratings=to_ratings(read_table(spark, data_dir, "rating_lines")),
        movies=to_movies(read_table(spark, data_dir, "movie_lines")),
    )
