"""Command-line helpers shared by all jobs."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.filesystem import SharedPath
from emberline.functions.sql_text import quote_identifier
from emberline.session import get_session
from emberline.workspace import materialize

PREVIEW_ROWS = 250
_MAX_PADDING = 40


def build_job_parser(name: str, description: str) -> ArgumentParser:
    """Build the argument parser for a command."""
    return ArgumentParser(
        prog=f"emberline {name}", description=description, allow_abbrev=False
    )


def build_report_parser(name: str, description: str) -> ArgumentParser:
    """Build the argument parser for a job that passes its result to ``output_report``."""
    parser = build_job_parser(name, description)
    parser.add_argument(
        "--output", help="a new folder in which to store the whole result as Parquet"
    )
    return parser


def add_help_epilog(
    parser: ArgumentParser, title: str, entries: Mapping[str, object]
) -> None:
    """Add a help epilog listing each entry's name and the first line of its docstring."""
    width = max(map(len, entries)) + 2
    lines = [
        f"  {name:{width}}{entry.__doc__.splitlines()[0]}"
        for name, entry in entries.items()
    ]
    parser.epilog = "\n".join([f"{title}:", *lines])
    parser.formatter_class = RawDescriptionHelpFormatter


def init_job(
    parser: ArgumentParser, argv: Sequence[str] | None
) -> tuple[SparkSession, Namespace]:
    """Return the Spark session and parsed arguments. Fail fast on invalid arguments or an existing output path."""
    args = parser.parse_args(argv)
    spark = get_session(parser.prog)
    if getattr(args, "output", None):
        SharedPath(spark, args.output).require_absent()
    return spark, args


def output_report(
    df: DataFrame, output: str | None = None, order: Sequence[Column | str] = ()
) -> None:
    """Print all rows sorted by ``order``. If ``output`` is set, write all rows there and print only the first page."""
    result_df = materialize(df, output) if output else df
    sorted_df = result_df.orderBy(*order) if order else result_df
    display_df = sorted_df.limit(PREVIEW_ROWS) if output else sorted_df
    # Fetch one partition at a time to avoid collecting the full result on the driver.
    rows = display_df.select(
        *(col(quote_identifier(name)).cast("string") for name in display_df.columns)
    ).toLocalIterator()
    page = [display_df.columns, *islice(rows, PREVIEW_ROWS)]
    while page:
        cells = [["NULL" if value is None else value for value in row] for row in page]
        widths = [min(max(map(len, column)), _MAX_PADDING) for column in zip(*cells)]
        print(
            "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in cells)
        )
        page = list(islice(rows, PREVIEW_ROWS))
    if output:
        print(f"Stored all {result_df.count()} rows in {output}")


def preview(df: DataFrame, num_rows: int) -> None:
    """Print the schema and ``num_rows`` sample rows."""
    df.printSchema()
    df.show(num_rows)
