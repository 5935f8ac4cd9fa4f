"""Tests for ingestion with quarantine and incremental batch merges. The malformed lines are synthetic."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from emberline.filesystem import SharedPath
from emberline.jobs import ingest
from emberline.jobs.merge import (
    CurrentCatalogue,
    CurrentRatings,
    DailyTraffic,
    backfill,
)
from emberline.operators.faults import BadInputError
from emberline.operators.purchases import to_purchases
from emberline.operators.words import merge_word_counts
from emberline.sources.batch_table import BatchTable
from emberline.sources.tables import read_table
from tests.odd_tables import make_log_line
from tests.support import (
    Stopped,
    assert_same_rows,
    make_lines_df,
    physical_plan,
    stop_at_commit,
)


@pytest.mark.parametrize(
    ("load", "name"),
    [
        (ingest.ingest_access_log, "access_log"),
        (ingest.ingest_purchases, "purchase_lines"),
        (ingest.ingest_ratings, "rating_lines"),
        (ingest.ingest_movies, "movie_lines"),
    ],
)
def test_accepted_and_quarantined_rows_reconcile_with_input(
    spark, odd, tmp_path, load, name
):
    lines_df = read_table(spark, odd.folder, name).select("line_id", "line")
    accepted_df, quarantine_df = load(lines_df, str(tmp_path / "out"))
    accepted_ids = {row.line_id for row in accepted_df.select("line_id").collect()}
    rejected_rows = [
        row for row in lines_df.collect() if row.line_id not in accepted_ids
    ]
    if name == "purchase_lines":
        rejected_rows = [row for row in rejected_rows if row.line.strip(" \t")]
    assert rejected_rows
    assert_same_rows(quarantine_df.select("line_id", "line"), rejected_rows)


def test_incomplete_plots_are_quarantined(spark, odd, tmp_path):
    samples_df = read_table(spark, odd.folder, "cover_samples")
    accepted_df, quarantine_df = ingest.ingest_plots(samples_df, str(tmp_path / "out"))
    assert sorted(row.sample_id for row in quarantine_df.collect()) == [
        0,
        1,
        2,
        3,
        7,
        8,
        9,
        10,
    ]
    assert accepted_df.count() == samples_df.count() - 8


@pytest.mark.parametrize(
    ("load", "tolerated", "fatal"),
    [
        (ingest.ingest_ratings, ["1::2::3::4"], "1::2::3"),
        (ingest.ingest_movies, ["1::A::B", "2::no genres"], "x::A::B"),
    ],
)
def test_strict_ingest_fails_before_writing(spark, tmp_path, load, tolerated, fatal):
    output_path = tmp_path / "out"
    with pytest.raises(BadInputError, match=fatal):
        load(make_lines_df(spark, [*tolerated, fatal]), str(output_path), strict=True)
    assert not output_path.exists()
    assert (
        load(
            make_lines_df(spark, tolerated), str(output_path), strict=True
        ).table.count()
        == 1
    )


def test_json_parsing_is_strict_and_keeps_last_duplicate_key(spark):
    lines = [
        '{"paymentType": "a", "paymentType": "b", "orderTotal": 5, "orderTotal": "n/a"}',
        '{"paymentType": "a", "paymentType": null, "orderTotal": "n/a", "orderTotal": 1.5e1}',
        *(
            '{"orderTotal": NaN}',
            '{"orderTotal": 01}',
            '{"a": 1,}',
            '{"a": "\\q"}',
            '{"a": "\t"}',
            '{"a": 1}]}',
        ),
    ]
    purchases_df = to_purchases(make_lines_df(spark, lines)).select(
        "line_id", "payment_type", "order_total"
    )
    assert_same_rows(purchases_df, [(0, "b", None), (1, None, 15.0)])


def test_merge_aggregates_late_data_by_event_date_and_is_idempotent(spark, tmp_path):
    first_df = make_lines_df(
        spark,
        [
            make_log_line(size="3"),
            make_log_line(time="06/Feb/2024:09:00:00 +0000"),
            "noise",
        ],
    )
    late_df = make_lines_df(
        spark,
        [
            make_log_line(time="06/Feb/2024:0:30:00 +0100"),
            make_log_line(time="31/Feb/2024:09:00:00 +0000"),
        ],
    )
    for batch_id, batch_df in (
        ("mon", first_df),
        ("tue", late_df),
        ("mon", first_df),
        ("tue", late_df),
    ):
        DailyTraffic(spark, str(tmp_path)).merge(batch_df, batch_id)
    rollup = DailyTraffic(spark, str(tmp_path))
    assert_same_rows(
        rollup.read(),
        [
            (date(2024, 2, 5), "/a", 2, 13, 3, 10),
            (date(2024, 2, 6), "/a", 1, 10, 10, 10),
        ],
    )
    assert rollup.lines_left_out() == 2


def test_upsert_keeps_latest_rating(spark, tmp_path):
    ratings_table = CurrentRatings(spark, str(tmp_path))
    ratings_table.merge(
        make_lines_df(spark, ["1::1::5::20", "1::2::5::20", "1::3::5::20"]), 0
    )
    ratings_table.merge(
        make_lines_df(
            spark,
            ["1::1::1::19", "1::2::2::20", "1::3::x::21", "2::1::3::1"],
            first_id=3,
        ),
        1,
    )
    expected = [
        (1, 1, 5.0, 20, 0),
        (1, 2, 2.0, 20, 4),
        (1, 3, 5.0, 20, 2),
        (2, 1, 3.0, 1, 6),
    ]
    assert_same_rows(ratings_table.read(), expected)


def test_second_backfill_raises_instead_of_skipping(spark, tmp_path):
    ratings_table = CurrentRatings(spark, str(tmp_path))
    backfill(ratings_table, make_lines_df(spark, ["1::1::5::20"]), "line_id")
    with pytest.raises(FileExistsError):
        backfill(
            ratings_table,
            make_lines_df(spark, ["1::1::5::20", "2::1::5::20"]),
            "line_id",
        )


@pytest.mark.parametrize("commit", [1, 2], ids=["storing the batch", "merging it"])
def test_interrupted_merge_is_atomic_and_completes_on_retry(spark, tmp_path, commit):
    rows_before = [(1, "Old", 1999, ["A"], 0)]
    rows_after = [(1, "New", -1, ["B"], 1)]
    update_df = make_lines_df(spark, ["1::New::B"], first_id=1)
    CurrentCatalogue(spark, str(tmp_path)).merge(
        make_lines_df(spark, ["1::Old (1999)::A"]), 0
    )
    with stop_at_commit(commit), pytest.raises(Stopped):
        CurrentCatalogue(spark, str(tmp_path)).merge(update_df, 1)

    reopened = CurrentCatalogue(spark, str(tmp_path))
    assert_same_rows(reopened.read(), rows_before if commit == 1 else rows_after)
    reopened.merge(update_df, 1)
    assert_same_rows(reopened.read(), rows_after)
    assert "Exchange" not in physical_plan(reopened.read())


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    def make_word_counts_df(num_words: int):
        return spark.range(0, num_words, 1, 1).select(
            col("id").alias("word"), lit(1).cast("bigint").alias("n")
        )

    table = BatchTable(spark, str(tmp_path), merge_word_counts)
    table.add(make_word_counts_df(20_000), "backfill")
    snapshot_df = table.read()
    for batch_id in range(3):
        table.add(make_word_counts_df(2), batch_id)
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert_same_rows(table.read().filter("n > 1"), [(0, 4), (1, 4)])

    table.compact()
    assert not set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    assert_same_rows(table.read().agg(count("*"), F.sum("n")), [(20_000, 20_006)])
    assert snapshot_df.agg(F.sum("n")).first()[0] == 20_000


def test_many_batches_are_compacted_and_reopening_reads_one_commit(spark, tmp_path):
    BatchTable(spark, str(tmp_path)).add(
        spark.range(-1, 0, 1, 1), "from an earlier run"
    )
    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(25):
        table.add(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert len(table.superseded_parts()) > 20
    table.remove_superseded()
    assert len(table.superseded_parts()) == 1

    with patch.object(
        SharedPath, "read_text", autospec=True, side_effect=SharedPath.read_text
    ) as read_text_spy:
        reopened = BatchTable(spark, str(tmp_path))
        assert [
            reopened.has(name) for name in (0, 24, "from an earlier run", 25, "07")
        ] == [True] * 3 + [False] * 2
        assert read_text_spy.call_count == 1 and len(reopened.read().inputFiles()) < 8
    assert_same_rows(reopened.read(), zip(range(-1, 25)))
    assert (
        max(
            commit_file.stat().st_size
            for commit_file in tmp_path.glob("commits/*.json")
        )
        < 1000
    )
