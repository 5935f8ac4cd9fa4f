"""Check that streaming results are unaffected by micro-batch boundaries and mid-batch restarts."""

import random
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when

from emberline.models import content, spam
from emberline.operators.frames import create_small_dataframe
from emberline.operators.mail import extract_mail_texts
from emberline.operators.naive_bayes import NaiveBayesModel
from emberline.plans import logs_sql, purchases_sql, words_sql
from emberline.sources.batch_table import BatchTable
from emberline.sources.tables import read_table, stream_table
from emberline.streaming import classifiers, logs, purchases, words
from tests.odd_tables import make_log_line
from tests.support import assert_same_rows, make_lines_df, stop_at_commit


class StreamFeeder:
    """Splits an archived table randomly into three files and runs a streaming query after writing each."""

    def __init__(self, archive, tmp_path):
        self.archive = archive
        self.inbox = tmp_path
        self.folder = str(tmp_path / "out")

    def run(self, name: str, start, stop_at: int | None = None):
        table = pq.read_table(f"{self.archive.folder}/{name}.parquet")
        row_order = random.Random(1).sample(range(table.num_rows), table.num_rows)
        (self.inbox / f"{name}.parquet").mkdir()
        for batch_id in range(3):
            pq.write_table(
                table.take(row_order[batch_id::3]),
                self.inbox / f"{name}.parquet" / f"{batch_id}.parquet",
            )
            stream_df = stream_table(self.archive.spark, str(self.inbox), name)
            if batch_id == 1 and stop_at:
                with stop_at_commit(stop_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    start(stream_df, self.folder).final()
            result_df = start(stream_df, self.folder).final()
        return result_df

    def stored(self, table_name: str):
        return BatchTable(self.archive.spark, f"{self.folder}/{table_name}").read()


@pytest.fixture
def feed(odd, tmp_path):
    return StreamFeeder(odd, tmp_path)


def test_word_counts(odd, feed):
    def start_query(lines_df, folder):
        return words.word_counts(
            lines_df.filter("file_path RLIKE '^[^/]*[.]txt$'"), folder
        )

    assert_same_rows(
        feed.run("text_lines", start_query, stop_at=2),
        odd.sql(words_sql.STREAM_WORD_COUNT),
    )


@pytest.mark.parametrize("stop_at", [2, 4], ids=["before the ids are stored", "after"])
def test_log_lines_are_ingested_exactly_once(odd, feed, stop_at):
    requests_df = feed.run("access_log", logs.request_table, stop_at)
    assert_same_rows(requests_df, odd.sql(logs_sql.STREAM_ACCESS_LOG_INGEST))
    invalid_rows = odd.sql(
        f"SELECT line_id, line FROM access_log EXCEPT {logs_sql.VALID_LOG_LINES}"
    )
    assert_same_rows(feed.stored("quarantine").drop("fault"), invalid_rows)


def test_late_data_updates_hourly_counts(odd, feed):
    hourly_df = feed.run("access_log", logs.hourly_status_counts, stop_at=1)
    assert_same_rows(
        hourly_df.drop("min_size", "max_size"),
        odd.sql(logs_sql.STREAM_HOURLY_STATUS_COUNTS),
    )


def test_top_endpoint_counts_are_cumulative(odd, feed):
    assert_same_rows(
        feed.run("access_log", logs.top_endpoints, stop_at=1),
        odd.sql(logs_sql.STREAM_TOP_ENDPOINTS),
    )


def test_client_alert_fires_once_in_batch_that_crosses_threshold(spark, tmp_path):
    folder = f"{tmp_path}/out"

    def run_query():
        return logs.heavy_clients(
            stream_table(spark, str(tmp_path), "access_log"), folder, more_than=2
        ).final()

    for batch_id, addresses in enumerate(["aaabbc", "abc", "ab"]):
        lines_df = make_lines_df(
            spark, [make_log_line(address) for address in addresses]
        )
        lines_df.write.mode("append").parquet(f"{tmp_path}/access_log.parquet")
        if batch_id == 1:
            for commit in (2, 2):
                with stop_at_commit(commit), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    run_query()
        clients_df = run_query()
    assert_same_rows(clients_df, [("a", 5), ("b", 4)])
    assert_same_rows(
        BatchTable(spark, f"{folder}/alerts").read(), [("a", 3, 0), ("b", 3, 1)]
    )


def test_purchase_groups_with_null_keys_are_merged(odd, feed):
    stats_df = feed.run("purchase_lines", purchases.purchase_stats, stop_at=3)
    assert_same_rows(stats_df, odd.sql(purchases_sql.PURCHASE_STATS))
    invalid_rows = odd.sql(
        f"FROM purchase_lines ANTI JOIN ({purchases_sql.INGEST_PURCHASES}) USING (line_id)"
    )
    assert_same_rows(
        feed.stored("quarantine").drop("fault"),
        [row for row in invalid_rows if row[1].strip()],
    )


def test_streaming_model_matches_batch_fit_and_can_predict(spark, odd, feed):
    weights_df = feed.run("snippets", classifiers.content_model, stop_at=3)
    assert_same_rows(
        weights_df,
        content.fit(read_table(spark, odd.folder, "snippets")).weights.collect(),
    )
    features_df = content.with_features(
        create_small_dataframe(spark, [("quick fox",)], "snippet_text string")
    )
    assert (
        NaiveBayesModel(weights_df).predict(features_df).first().prediction
        in content.CLASSES
    )


def test_messages_are_classified_exactly_once(spark, odd, feed, tmp_path):
    labels_df, messages_df = (
        read_table(spark, odd.folder, name) for name in ("mail_labels", "mail_messages")
    )
    spam.fit(labels_df, extract_mail_texts(messages_df)).save(f"{tmp_path}/model")
    start_query = partial(classifiers.spam_verdicts, model_path=f"{tmp_path}/model")
    batch_ids = count()

    def start_with_injected_failure(stream_df, folder):
        if next(batch_ids) == 1:
            name = pq.read_table(tmp_path / "mail_messages.parquet/1.parquet")[
                "file_name"
            ][-1].as_py()
            failing_expr = when(
                col("file_name") == name, raise_error("Stopped")
            ).otherwise(col("file_name"))
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(
                    stream_df.repartition(4).withColumn("file_name", failing_expr),
                    folder,
                ).final()
        return start_query(stream_df, folder)

    assert_same_rows(
        feed.run("mail_messages", start_with_injected_failure),
        odd.rows("stream_spam_scoring"),
    )


def test_block_range_filter_skips_blocks_between_old_and_new_ids(spark):
    batch_df = logs._with_id_bitmap(
        create_small_dataframe(
            spark, [(-5,), (6_400_000,), (6_400_100,)], "line_id bigint"
        )
    )
    history_df = spark.range(-10, 200_000).toDF("block")
    assert_same_rows(
        history_df.filter(logs._build_block_range_filter(batch_df)),
        [(-1,), (100_000,), (100_001,)],
    )
