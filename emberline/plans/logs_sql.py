"""DuckDB reference SQL for the exact traffic queries."""

from emberline.operators.access_log import FIELDS, LINE_PATTERN, TEXT_FIELDS
from emberline.plans.common_sql import WHITESPACE_PATTERN

# DuckDB's \s does not match the vertical tab.
_PATTERN = LINE_PATTERN.replace(r"\S", r"[^\t-\r ]").replace(r"\s", WHITESPACE_PATTERN)
_NO_SIZE_PATTERN = _PATTERN.replace(r"(\d+)", "-")
_IS_REQUEST = f"TRY_CAST(regexp_extract(line, '{_PATTERN}', 9) AS BIGINT) IS NOT NULL"

VALID_LOG_LINES = f"SELECT line_id, line FROM access_log WHERE {_IS_REQUEST}"

INGEST_ACCESS_LOG = f"""
    SELECT line_id, {", ".join(f"parts.{name} AS {name}" for name in TEXT_FIELDS)},
           CAST(parts.response_code AS INT) AS response_code, CAST(parts.content_size AS BIGINT) AS content_size
    FROM (SELECT line_id, regexp_extract(line, '{_PATTERN}', {list(FIELDS)}) AS parts FROM ({VALID_LOG_LINES}))
"""
_REQUESTS = f"({INGEST_ACCESS_LOG})"

# Requests with a valid timestamp, converted to UTC in the "moment" column.
TIMED_REQUESTS = rf"""
    SELECT * EXCLUDE (clock, local_time, minutes), local_time - to_minutes(minutes) AS moment
    FROM (
        SELECT *, try_strptime(clock.written, '%d/%b/%Y:%H:%M:%S') AS local_time,
               TRY_CAST(clock.sign || clock.hours AS INT) * 60 + TRY_CAST(clock.sign || clock.mins AS INT) AS minutes
        FROM (
            SELECT *, regexp_extract(
                date_time_string,
                '^(\d\d/[A-Z][a-z][a-z]/\d{{4}}:(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d) ([+-])(\d\d)([0-5]\d)$',
                ['written', 'sign', 'hours', 'mins']) AS clock
            FROM {_REQUESTS}))
    WHERE year(local_time) > 0 AND abs(minutes) <= 18 * 60
"""

PREVIEW_REQUESTS = f"SELECT * FROM {_REQUESTS} ORDER BY line_id LIMIT 15"

STREAM_ACCESS_LOG_INGEST = f"SELECT DISTINCT * FROM {_REQUESTS}"

LOG_PARSE_ERROR_COUNTS = f"""
    SELECT web_host, count(*) AS line_count, count(*) FILTER ({_IS_REQUEST}) AS parsed,
           count(*) FILTER (regexp_matches(line, '{_NO_SIZE_PATTERN}')) AS no_size,
           line_count - parsed - no_size AS malformed
    FROM access_log GROUP BY web_host
"""

LOG_SIZE_SUMMARY = f"""
    SELECT CAST(sum(content_size) // count(*) AS BIGINT) AS avg_size,
           min(content_size) AS min_size, max(content_size) AS max_size
    FROM {_REQUESTS}
"""

LOG_SIZE_STATS = f"""
    SELECT avg(content_size) AS avg_size, max(content_size) AS max_size, min(content_size) AS min_size,
           TRY_CAST(sum(content_size) AS BIGINT) AS sum_size
    FROM {_REQUESTS}
"""

LOG_STATUS_COUNTS = f"SELECT response_code, count(*) AS requests FROM {_REQUESTS} GROUP BY 1 ORDER BY 1 LIMIT 100"

LOG_METHOD_COUNTS = f"SELECT method, count(*) AS requests FROM {_REQUESTS} GROUP BY 1"

LOG_FREQUENT_CLIENTS = f"SELECT ip_address FROM {_REQUESTS} GROUP BY 1 HAVING count(*) > 10 ORDER BY 1 LIMIT 100"

LOG_HEAVY_CLIENTS = f"SELECT ip_address, count(*) AS requests FROM {_REQUESTS} GROUP BY 1 HAVING count(*) > 250"

STREAM_HEAVY_CLIENTS = LOG_HEAVY_CLIENTS

LOG_ENDPOINT_RANKING = f"""
    SELECT endpoint, count(*) AS requests, row_number() OVER (ORDER BY count(*) DESC, endpoint) AS place
    FROM {_REQUESTS} GROUP BY endpoint
"""

LOG_TOP_ENDPOINTS = (
    f"SELECT endpoint, requests FROM ({LOG_ENDPOINT_RANKING}) WHERE place <= 10"
)

STREAM_TOP_ENDPOINTS = (
    f"SELECT place, endpoint, requests FROM ({LOG_ENDPOINT_RANKING}) WHERE place <= 10"
)

LOG_TRAFFIC_REPORT_JOB = f"""
    SELECT 'size' AS report, unnest(['avg', 'min', 'max']) AS item, unnest([avg_size, min_size, max_size]) AS amount
    FROM ({LOG_SIZE_SUMMARY})
    UNION ALL SELECT 'status', CAST(response_code AS VARCHAR), requests FROM ({LOG_STATUS_COUNTS})
    UNION ALL SELECT 'client', ip_address, NULL FROM ({LOG_FREQUENT_CLIENTS})
    UNION ALL SELECT 'endpoint', endpoint, requests FROM ({LOG_TOP_ENDPOINTS})
"""

LOG_USAGE_REPORT_JOB = f"""
    SELECT 'size' AS report, unnest(['avg', 'min', 'max', 'sum']) AS item,
           unnest([NULL, min_size, max_size, sum_size]) AS amount, unnest([avg_size]) AS mean
    FROM ({LOG_SIZE_STATS})
    UNION ALL SELECT 'method', method, requests, NULL FROM ({LOG_METHOD_COUNTS})
    UNION ALL SELECT 'endpoint', endpoint, requests, NULL FROM ({LOG_ENDPOINT_RANKING}) WHERE place <= 25
    UNION ALL SELECT 'client', ip_address, requests, NULL FROM ({LOG_HEAVY_CLIENTS})
"""

EXPORT_REQUESTS = f"""
    SELECT unnest(['csv', 'json', 'parquet', 'avro']) AS format, response_code, count(*) AS requests,
           TRY_CAST(sum(content_size) AS BIGINT) AS total_size,
           CAST(sum({" + ".join(f"length({name})" for name in TEXT_FIELDS)}) AS BIGINT) AS text_length
    FROM {_REQUESTS} GROUP BY response_code
"""

LOG_DAILY_ROLLUP_MERGE = f"""
    SELECT CAST(moment AS DATE) AS day, endpoint, count(*) AS requests,
           TRY_CAST(sum(content_size) AS BIGINT) AS total_size,
           min(content_size) AS min_size, max(content_size) AS max_size
    FROM ({TIMED_REQUESTS}) GROUP BY 1, 2
"""

STREAM_HOURLY_STATUS_COUNTS = f"""
    SELECT date_trunc('hour', moment) AS hour_start, response_code, count(*) AS requests,
           TRY_CAST(sum(content_size) AS BIGINT) AS total_size
    FROM ({TIMED_REQUESTS}) GROUP BY 1, 2
"""

LOG_SESSIONS_JOB = f"""
    WITH marked AS (
        SELECT *, coalesce(epoch(moment - lag(moment) OVER in_time) > 1800, true) AS opens
        FROM ({TIMED_REQUESTS}) WINDOW in_time AS (PARTITION BY ip_address ORDER BY moment, line_id)
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip_address ORDER BY moment, line_id) AS visit FROM marked)
    SELECT ip_address, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS requests,
           count(DISTINCT endpoint) AS endpoints, first(endpoint ORDER BY moment, line_id) AS entry_endpoint,
           last(endpoint ORDER BY moment, line_id) AS exit_endpoint
    FROM numbered GROUP BY ip_address, visit
"""
