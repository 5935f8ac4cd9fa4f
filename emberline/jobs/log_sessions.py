"""Sessionize web server logs, recording each session's client, timing, request volume and entry page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from emberline.jobs.command import init_job, build_job_parser
from emberline.operators.access_log import parse_requests
from emberline.operators.visits import SESSION_TIMEOUT_SECONDS, sessionize_requests
from emberline.sources.files import read_numbered_lines
from emberline.workspace import materialize


def run(
    lines: DataFrame, folder: str, longest_gap: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Sessionize ``(line_id, line)`` rows, write the sessions to a new directory and return the resulting table."""
    return materialize(sessionize_requests(parse_requests(lines), longest_gap), folder)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("log-sessions", __doc__)
    parser.add_argument("log_path")
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--longest-gap",
        type=int,
        default=SESSION_TIMEOUT_SECONDS,
        help="within a visit, in seconds",
    )
    spark, args = init_job(parser, argv)
    sessions = run(
        read_numbered_lines(spark, args.log_path), args.output, args.longest_gap
    )
    print(f"Stored {sessions.count()} visits in {args.output}")
