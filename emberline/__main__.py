"""CLI entry point. Run ``python -m emberline COMMAND ...`` or pass this file to ``spark-submit``."""

import logging
import sys
from argparse import REMAINDER, ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from emberline.jobs import (
    content_classifier,
    cover_classifier,
    ingest,
    json_inspect,
    lens_classifier,
    log_sessions,
    merge,
    movie_recommender,
    order_sql,
    purchase_stats,
    spam_filter,
    traffic_report,
    usage_report,
    watch,
    word_count,
    word_export,
)
from emberline.jobs.command import add_help_epilog
from emberline.operators.faults import BadInputError
from emberline.plans import catalog

COMMANDS = {
    "word-count": word_count,
    "word-export": word_export,
    "traffic-report": traffic_report,
    "usage-report": usage_report,
    "log-sessions": log_sessions,
    "purchase-stats": purchase_stats,
    "order-sql": order_sql,
    "json-inspect": json_inspect,
    "lens-classifier": lens_classifier,
    "content-classifier": content_classifier,
    "spam-filter": spam_filter,
    "cover-classifier": cover_classifier,
    "movie-recommender": movie_recommender,
    "ingest": ingest,
    "merge": merge,
    "watch": watch,
    "query": catalog,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("emberline")
    add_help_epilog(parser, "commands", COMMANDS)
    parser.add_argument("command", choices=COMMANDS, metavar="COMMAND")
    parser.add_argument(
        "arguments", nargs=REMAINDER, help="see emberline COMMAND --help"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    try:
        COMMANDS[args.command].main(args.arguments)
    except (
        AnalysisException,
        BadInputError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        sys.exit(f"emberline {args.command}: {error}")


if __name__ == "__main__":
    main()
