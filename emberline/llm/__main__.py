"""Apply a corpus operator to an entire archive table."""

import inspect
from collections.abc import Callable, Sequence

from emberline.jobs.command import (
    init_job,
    output_report,
    add_help_epilog,
    build_report_parser,
)
from emberline.llm import queries


def get_queries() -> dict[str, Callable]:
    """Return the public functions defined in ``queries``, keyed by name."""
    return {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_queries()
    parser = build_report_parser("llm", __doc__)
    add_help_epilog(parser, "queries", queries_by_name)
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument("archive")
    spark, args = init_job(parser, argv)
    output_report(queries_by_name[args.query](spark, args.archive), args.output)


if __name__ == "__main__":
    main()
