"""Run a named query or an ad hoc SQL statement over an archive."""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.command import (
    init_job,
    output_report,
    add_help_epilog,
    build_report_parser,
)
from emberline.plans import (
    lenses,
    logs,
    mail,
    movies,
    plots,
    purchases,
    snippets,
    texts,
    views,
    words,
)
from emberline.sql import register_functions

MODULES = (words, texts, logs, purchases, lenses, snippets, mail, plots, movies, views)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries = named_queries()
    parser = build_report_parser("query", __doc__)
    add_help_epilog(parser, "queries", queries)
    parser.add_argument("data_dir")
    query_group = parser.add_mutually_exclusive_group(required=True)
    query_group.add_argument(
        "--name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_group.add_argument(
        "--sql",
        help="a statement over the views purchases, requests, ratings and movies",
    )
    parser.add_argument(
        "--store", help="the folder for the tables or the model that the query stores"
    )
    spark, args = init_job(parser, argv)
    if args.store and not (
        args.name and "folder" in inspect.signature(queries[args.name]).parameters
    ):
        parser.error("this query stores nothing")
    if args.name:
        options = {"folder": args.store} if args.store else {}
        output_report(queries[args.name](spark, args.data_dir, **options), args.output)
    else:
        register_functions(spark)
        output_report(views.sql_over_views(spark, args.data_dir, args.sql), args.output)
