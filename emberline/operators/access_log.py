"""Parse web server access logs into a typed DataFrame of requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    split,
    substr,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

from emberline.operators.faults import get_valid_rows
from emberline.operators.frames import with_column_evaluated_once

# Common Log Format: address, identity, user, time, method, endpoint, protocol, status and size.
# Anything after the size, such as the referrer and user agent, is ignored.
LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'
)
TEXT_FIELDS = (
    "ip_address",
    "client_identd",
    "user_id",
    "date_time_string",
    "method",
    "endpoint",
    "protocol",
)
FIELDS = (*TEXT_FIELDS, "response_code", "content_size")

_PREFIX_BEFORE_SIZE = LINE_PATTERN.removesuffix(r"(\d+)")
_TIME_PATTERN = r"^\d\d/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(?!0000)\d{4}:\d\d?:\d\d:\d\d [+-]\d{4}\z"
_TIME_FORMAT = "dd/MMM/yyyy:H:mm:ss Z"


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the nine ``FIELDS`` and a ``fault`` column.

    ``fault`` is ``no_size`` for a request logged with ``-`` as its size, and ``malformed``
    for any other line that does not match or whose size overflows a 64-bit integer.
    """
    line = col("line")
    # Up to 18 digits always fit in a bigint, so nearly every line short-circuits on the first regex.
    is_valid = line.rlike(_PREFIX_BEFORE_SIZE + r"\d{1,18}(?!\d)") | (
        line.rlike(LINE_PATTERN)
        & regexp_extract(line, LINE_PATTERN, 9).try_cast("bigint").isNotNull()
    )
    fault = (
        when(is_valid, None)
        .when(line.rlike(_PREFIX_BEFORE_SIZE + "-"), "no_size")
        .otherwise("malformed")
    )
    # Splitting a validated line once is much cheaper than running a regex for each field.
    tokens = when(col("fault").isNull(), split(line, " ", 11))
    validated = with_column_evaluated_once(lines, "fault", fault).withColumn(
        "_words", tokens
    )
    return validated.withColumns(_extract_fields(col("_words"))).drop("_words")


def _extract_fields(tokens: Column) -> dict[str, Column]:
    # The timestamp spans two tokens, unless its UTC offset is separated by other whitespace such as a tab.
    num_time_tokens = when(tokens[3].endswith("]"), 1).otherwise(2)
    method, endpoint, protocol, status, size = (
        tokens[num_time_tokens + index] for index in range(3, 8)
    )
    return {
        "ip_address": tokens[0],
        "client_identd": tokens[1],
        "user_id": tokens[2],
        "date_time_string": btrim(
            array_join(F.slice(tokens, 4, num_time_tokens), " "), lit("[]")
        ),
        "method": substr(method, lit(2)),
        "endpoint": endpoint,
        "protocol": left(protocol, length(protocol) - 1),
        "response_code": status.cast("int"),
        "content_size": regexp_extract(size, r"^\d+", 0).cast("bigint"),
    }


def parse_requests(lines: DataFrame) -> DataFrame:
    """Return the valid lines parsed into the nine ``FIELDS``. Columns other than ``line`` are preserved."""
    return get_valid_rows(parse_log(lines))


def request_day() -> Column:
    """Return the UTC date of the request timestamp, or null if the timestamp is invalid."""
    return date_from_unix_date(floor(epoch_seconds() / 86400).cast("int"))


def request_hour() -> Column:
    """Return the request timestamp truncated to the UTC hour, or null if the timestamp is invalid."""
    return timestamp_seconds(floor(epoch_seconds() / 3600) * 3600)


def epoch_seconds() -> Column:
    """Return the request timestamp in Unix seconds, independent of the session time zone, or null if it is invalid."""
    raw_time = col("date_time_string")
    return unix_seconds(
        try_to_timestamp(regexp_substr(raw_time, lit(_TIME_PATTERN)), lit(_TIME_FORMAT))
    )


def count_parse_errors(lines: DataFrame, by: str) -> DataFrame:
    """Return ``(by, line_count, parsed, no_size, malformed)``, counting the lines excluded from reports by reason."""
    fault = col("fault")
    return (
        parse_log(lines)
        .groupBy(by)
        .agg(
            count("*").alias("line_count"),
            count_if(fault.isNull()).alias("parsed"),
            count_if(fault == "no_size").alias("no_size"),
            count_if(fault == "malformed").alias("malformed"),
        )
    )
