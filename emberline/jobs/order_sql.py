"""Run a SQL statement over JSON orders, with every field exposed as a column of the ``buyings`` view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.command import init_job, output_report, build_report_parser
from emberline.operators.json_schema import infer_field_types, read_records
from emberline.operators.purchases import ORDER_FIELDS, parse_order_fields
from emberline.sources.files import read_lines

ORDERS_BY_DAY_AND_SHIPPING = """
    SELECT left(orderTime, 10) AS order_day, shipping.mode AS shipping_mode,
           count(*) AS num_orders, count(DISTINCT orderId) AS order_ids, count_if(giftWrap) AS gift_orders,
           coalesce(sum(array_size(coupons)), 0) AS coupons, max(discount) AS max_discount
    FROM buyings GROUP BY 1, 2
"""


def register_orders(spark: SparkSession, json_path: str) -> DataFrame:
    """Infer the schema in one pass and register the orders as the temp view ``buyings``, keeping JSON field names."""
    orders = parse_order_fields(
        read_lines(spark, json_path),
        infer_field_types(read_records(spark, json_path), ORDER_FIELDS),
    )
    orders.createOrReplaceTempView("buyings")
    return orders


def run(
    spark: SparkSession, json_path: str, statement: str = ORDERS_BY_DAY_AND_SHIPPING
) -> DataFrame:
    """Print the nested schema of the orders and return the statement's result."""
    register_orders(spark, json_path).printSchema()
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("order-sql", __doc__)
    parser.add_argument("json_path")
    parser.add_argument(
        "--sql",
        default=ORDERS_BY_DAY_AND_SHIPPING,
        help="by default, per day and shipping mode",
    )
    spark, args = init_job(parser, argv)
    output_report(run(spark, args.json_path, args.sql), args.output)
