"""Ingest raw files into a typed Parquet table and quarantine malformed records alongside it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from emberline.jobs.command import init_job, build_job_parser
from emberline.models import cover
from emberline.operators.access_log import parse_log
from emberline.operators.faults import require_no_errors
from emberline.operators.mail import extract_mail_bodies
from emberline.operators.movies import parse_movies
from emberline.operators.purchases import parse_purchases
from emberline.operators.ratings import parse_ratings
from emberline.sources import files, folders
from emberline.sources.sinks import IngestResult, write_with_quarantine
from emberline.sql import register_text_cleaner
from emberline.workspace import materialize


def ingest_access_log(lines: DataFrame, folder: str) -> IngestResult:
    """Parse access log lines and write them as request records."""
    return write_with_quarantine(parse_log(lines), folder)


def ingest_purchases(lines: DataFrame, folder: str) -> IngestResult:
    """Parse JSON lines and write them as purchase records. Blank lines are dropped, not quarantined."""
    return write_with_quarantine(parse_purchases(lines), folder)


def ingest_ratings(lines: DataFrame, folder: str, strict: bool = False) -> IngestResult:
    """Parse and write ratings. If ``strict``, fail on any malformed line before writing anything."""
    parsed = parse_ratings(lines)
    if strict:
        require_no_errors(parsed)
    return write_with_quarantine(parsed, folder)


def ingest_movies(lines: DataFrame, folder: str, strict: bool = False) -> IngestResult:
    """Parse and write the movie catalogue. If ``strict``, fail on an invalid movie id before writing anything."""
    parsed = parse_movies(lines)
    if strict:
        require_no_errors(parsed, faults=["movie_id"])
    return write_with_quarantine(parsed, folder)


def ingest_plots(samples: DataFrame, folder: str) -> IngestResult:
    """Write forest plots as feature arrays. Plots with a missing or non-finite feature are quarantined."""
    return write_with_quarantine(cover.parse_plots(samples), folder)


def ingest_mail(messages: DataFrame, folder: str) -> DataFrame:
    """Write the decoded body of each message. Malformed messages are kept with a null body."""
    return materialize(extract_mail_bodies(messages), folder)


def ingest_snippets(snippets: DataFrame, folder: str) -> DataFrame:
    """Clean each snippet's text with the SQL function ``textCleaner`` and write the result."""
    spark = snippets.sparkSession
    register_text_cleaner(spark)
    return materialize(
        snippets.selectExpr(
            "passage", "textCleaner(snippet_text) AS cleaned", "class_name"
        ),
        folder,
    )


# Maps each input type to its (reader, ingest function) pair.
KINDS = {
    "access-log": (files.read_lines, ingest_access_log),
    "purchases": (files.read_numbered_lines, ingest_purchases),
    "ratings": (files.read_numbered_lines, ingest_ratings),
    "movies": (files.read_numbered_lines, ingest_movies),
    "plots": (partial(files.read_samples, features=cover.FEATURES), ingest_plots),
    "mail": (folders.read_mail_folder, ingest_mail),
    "snippets": (files.read_snippets, ingest_snippets),
}
STRICT_KINDS = ("ratings", "movies")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("ingest", __doc__)
    parser.add_argument("kind", choices=KINDS)
    parser.add_argument("input_path")
    parser.add_argument("output_folder")
    parser.add_argument(
        "--strict", action="store_true", help="fail on a bad rating line or movie id"
    )
    spark, args = init_job(parser, argv)
    if args.strict and args.kind not in STRICT_KINDS:
        parser.error(f"--strict applies to {' and '.join(STRICT_KINDS)} only")
    read_fn, ingest_fn = KINDS[args.kind]
    if args.strict:
        ingest_fn = partial(ingest_fn, strict=True)
    ingest_fn(read_fn(spark, args.input_path), args.output_folder)
    print(f"Stored {args.kind} in {args.output_folder}")
