"""Streaming word counts."""

from pyspark.sql import DataFrame

from emberline.operators.words import count_words, merge_word_counts
from emberline.sources.batch_table import BatchTable
from emberline.streaming.runner import StreamHandle, start_batch_stream


def word_counts(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain ``(word, n)`` in ``folder/counts``. That table is the stream's only state."""
    counts_table = BatchTable(lines.sparkSession, f"{folder}/counts", merge_word_counts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.add(count_words(batch_df), batch_id)

    return StreamHandle(
        start_batch_stream(lines.select("line"), process_batch, folder, interval),
        counts_table.read,
    )
