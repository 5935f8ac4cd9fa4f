"""Run a streaming query that updates a stored result as files are added to an archive table."""

from collections.abc import Sequence

from emberline.jobs.command import init_job, output_report, build_job_parser
from emberline.sources.tables import stream_table
from emberline.streaming import classifiers, logs, purchases, words

# Maps each stream name to its source table in the archive and the function that starts the query.
STREAMS = {
    "word-counts": ("text_lines", words.word_counts),
    "requests": ("access_log", logs.request_table),
    "hourly-status": ("access_log", logs.hourly_status_counts),
    "heavy-clients": ("access_log", logs.heavy_clients),
    "top-endpoints": ("access_log", logs.top_endpoints),
    "purchase-stats": ("purchase_lines", purchases.purchase_stats),
    "spam-verdicts": ("mail_messages", classifiers.spam_verdicts),
    "content-model": ("snippets", classifiers.content_model),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser("watch", __doc__)
    parser.add_argument("stream", choices=STREAMS)
    parser.add_argument("data_dir")
    parser.add_argument(
        "output_folder", help="the same folder again resumes the stream"
    )
    parser.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop when the input is used up',
    )
    parser.add_argument("--model", help="the stored filter for spam-verdicts")
    spark, args = init_job(parser, argv)
    if (args.stream == "spam-verdicts") != (args.model is not None):
        parser.error("--model is needed for spam-verdicts, and for no other stream")
    table_name, start_stream = STREAMS[args.stream]
    options = {"model_path": args.model} if args.model else {}
    source_df = stream_table(spark, args.data_dir, table_name)
    output_report(
        start_stream(source_df, args.output_folder, args.interval, **options).final()
    )
