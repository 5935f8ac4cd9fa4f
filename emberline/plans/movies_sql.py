"""DuckDB reference SQL for the rating and catalogue queries that do not use a factor model."""

from emberline.plans.common_sql import split_hash_fraction, without_trailing_empty

_FIELDS = without_trailing_empty("string_split(line, '::')")
_TRAINS = f"{split_hash_fraction('user_id', 'movie_id')} < 0.9"


def _parse_integer_field(position: int, data_type: str) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS {data_type}) END"


_PARSED_RATINGS = rf"""(
    SELECT line_id, line, {_parse_integer_field(1, "INT")} AS user_id, {_parse_integer_field(2, "INT")} AS movie_id,
           CASE WHEN regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating,
           {_parse_integer_field(4, "BIGINT")} AS rated_at,
           CASE WHEN len(fields) <> 4 THEN 'field_count'
                WHEN user_id IS NULL THEN 'user_id'
                WHEN movie_id IS NULL THEN 'movie_id'
                WHEN rating IS NULL OR NOT isfinite(rating) THEN 'rating'
                WHEN rated_at IS NULL THEN 'rated_at' END AS reason
    FROM (SELECT *, {_FIELDS} AS fields FROM rating_lines))"""

INGEST_RATINGS = f"""
    SELECT line_id, user_id, movie_id, rating, rated_at FROM {_PARSED_RATINGS} WHERE reason IS NULL
"""

VALIDATE_RATINGS = (
    f"SELECT line_id, line, reason FROM {_PARSED_RATINGS} WHERE reason IS NOT NULL"
)

INGEST_MOVIES = rf"""
    SELECT line_id, {_parse_integer_field(1, "INT")} AS movie_id,
           CASE WHEN dated THEN left(fields[2], -7) ELSE fields[2] END AS title,
           CASE WHEN dated THEN CAST(left(right(fields[2], 5), 4) AS INT) ELSE -1 END AS year,
           {without_trailing_empty("string_split(fields[3], '|')")} AS genres
    FROM (SELECT line_id, {_FIELDS} AS fields, regexp_matches(fields[2], ' \(\d{{4}}\)$') AS dated FROM movie_lines)
    WHERE len(fields) = 3 AND movie_id IS NOT NULL
"""

RATINGS_UPSERT = f"""
    SELECT user_id, movie_id, rating, rated_at, line_id FROM ({INGEST_RATINGS})
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, line_id DESC) = 1
"""

MOVIE_CATALOGUE_UPSERT = f"""
    SELECT movie_id, title, year, genres, line_id FROM ({INGEST_MOVIES})
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
"""

GENRE_RATING_STATS = f"""
    SELECT genre, year, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating
    FROM ({INGEST_RATINGS})
    JOIN (SELECT DISTINCT movie_id, year, unnest(genres) AS genre FROM ({MOVIE_CATALOGUE_UPSERT})) USING (movie_id)
    WHERE genre <> '' GROUP BY ALL
"""

TITLED_RATING_LISTS = f"""
    WITH best AS (
        SELECT user_id, movie_id, rating,
               row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id, line_id) AS place
        FROM ({INGEST_RATINGS}) QUALIFY place <= 10)
    SELECT user_id, list(title || ' (' || year || ') - ' || rating ORDER BY place, line_id) AS entries
    FROM best JOIN ({INGEST_MOVIES}) USING (movie_id) GROUP BY user_id
"""

TRAIN_TEST_SPLIT = f"""
    SELECT line_id, user_id, movie_id, CASE WHEN {_TRAINS} THEN 'train' ELSE 'test' END AS side
    FROM ({INGEST_RATINGS})
"""

RATING_BASELINE_RMSE = f"""
    WITH guesses AS (
        SELECT rating, trains, avg(rating) FILTER (trains) OVER () AS overall,
               avg(rating) FILTER (trains) OVER (PARTITION BY user_id) AS of_user,
               avg(rating) FILTER (trains) OVER (PARTITION BY movie_id) AS of_movie,
               of_user + of_movie IS NOT NULL AS known
        FROM (SELECT *, {_TRAINS} AS trains FROM ({INGEST_RATINGS})))
    SELECT unnest(['overall', 'user', 'movie']) AS baseline,
           count(*) FILTER (known) AS scored, count(*) FILTER (NOT known) AS dropped,
           unnest([sqrt(avg((rating - overall) ^ 2) FILTER (known)),
                   sqrt(avg((rating - of_user) ^ 2) FILTER (known)),
                   sqrt(avg((rating - of_movie) ^ 2) FILTER (known))]) AS rmse
    FROM guesses WHERE NOT trains
"""
