"""Parse orders from JSON Lines and compute order statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from emberline.functions.json_lines import (
    FieldType,
    cast_tagged_value,
    parse_object,
    cast_fields,
)
from emberline.operators.faults import get_valid_rows
from emberline.operators.frames import with_column_evaluated_once

# Maps each typed column to its source JSON field.
JSON_FIELD_NAMES = {
    "product_category": "productCategory",
    "payment_type": "paymentType",
    "buying_location": "buyingLocation",
    "order_total": "orderTotal",
}
CATEGORY_COLUMNS = ("product_category", "payment_type", "buying_location")
# Declared schema for the known order fields. These types take precedence over inferred types.
ORDER_FIELDS = {
    "orderId": "bigint",
    "orderTime": "string",
    "productCategory": "text",
    "paymentType": "text",
    "buyingLocation": "text",
    "orderTotal": "double",
    "discount": "double",
    "giftWrap": "boolean",
    "coupons": ["text"],
    "shipping": {"mode": "string"},
}


def parse_purchases(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the typed order columns and ``fault``. Blank lines are skipped.

    Non-string categories are converted to their JSON text. A non-numeric total becomes null
    without affecting the order's other fields.
    """
    values = col("_values")
    mappings = enumerate(JSON_FIELD_NAMES.items())
    columns = {
        column: cast_tagged_value(values[index], ORDER_FIELDS[field])
        for index, (column, field) in mappings
    }
    parsed_df = _with_parsed_json(lines_df, list(JSON_FIELD_NAMES.values()))
    return parsed_df.withColumns(
        {**columns, "fault": when(values.isNull(), "json")}
    ).drop("_values")


def parse_order_fields(
    lines_df: DataFrame, field_types: Mapping[str, FieldType]
) -> DataFrame:
    """Parse non-blank lines into one column per field in ``field_types``. Malformed lines produce all-null rows."""
    return _with_parsed_json(lines_df, list(field_types)).select(
        *cast_fields(col("_values"), field_types)
    )


def _with_parsed_json(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    non_blank_df = lines_df.filter(col("line").rlike(r"[^ \t]"))
    return with_column_evaluated_once(
        non_blank_df, "_values", parse_object(col("line"), fields)
    )


def to_purchases(lines_df: DataFrame) -> DataFrame:
    """Return the lines that are valid JSON objects as typed columns. Columns other than ``line`` are preserved."""
    return get_valid_rows(parse_purchases(lines_df))


def order_stats(purchases_df: DataFrame) -> DataFrame:
    """Compute ``num_orders``, ``min_order`` and ``max_order`` per product category, payment type and location."""
    return purchases_df.groupBy(*CATEGORY_COLUMNS).agg(
        count("*").alias("num_orders"),
        F.min("order_total").alias("min_order"),
        F.max("order_total").alias("max_order"),
    )


def merge_order_stats(stats: DataFrame) -> DataFrame:
    """Merge ``order_stats`` results from multiple batches."""
    return stats.groupBy(*CATEGORY_COLUMNS).agg(
        F.sum("num_orders").alias("num_orders"),
        F.min("min_order").alias("min_order"),
        F.max("max_order").alias("max_order"),
    )
