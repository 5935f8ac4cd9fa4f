"""Infer the schema of JSON Lines files and preview their records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from emberline.jobs.command import init_job, build_report_parser
from emberline.operators.json_schema import describe_fields, read_records
from emberline.workspace import materialize


def run(spark: SparkSession, json_path: str, output: str | None = None) -> DataFrame:
    """Print the nested schema and up to 20 records; write and return ``(field, data_type, nested_type)``."""
    records = read_records(spark, json_path)
    fields = materialize(describe_fields(records), output)
    for field in fields.orderBy("field").toLocalIterator():
        print(
            f"{field.field}: {field.nested_type if field.data_type in ('struct', 'array') else field.data_type}"
        )
    for (record,) in records.select(to_json("record")).take(20):
        print(record)
    return fields


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_report_parser("json-inspect", __doc__)
    parser.add_argument("json_path")
    spark, args = init_job(parser, argv)
    run(spark, args.json_path, args.output)
