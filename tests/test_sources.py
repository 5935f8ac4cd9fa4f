"""Tests for readers, writers and the shared workspace."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline import workspace
from emberline.filesystem import SharedPath
from emberline.operators.frames import create_small_dataframe
from emberline.plans.purchases_sql import JSON_INSPECT_JOB
from emberline.sources import files, folders, restore, sinks, tables
from tests.odd_tables import TEXTS
from tests.support import (
    assert_same_rows,
    make_lines_df,
    physical_plan,
    session_settings,
)

FIELDS = st.text(st.sampled_from([*" \t,;\"'\\#aN0é🙂\x00"]), max_size=6)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def test_read_text_folder_reads_only_top_level_txt_files(spark, tmp_path):
    folder = tmp_path / "my texts"
    included = [
        "a.txt",
        "b ü.txt",
        "_a.txt",
        ".b.txt",
        "log 10:30.txt",
        "_x=1.txt",
        "[*] 100%+.txt",
        "ж" * 125 + ".txt",
    ]
    for name in (
        *included,
        "c.TXT",
        "d.md",
        "_e.md",
        "year=1/e.txt",
        "f.txt/g.txt",
        "_h.txt/i.txt",
        "at 1:00/j.txt",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(f"{BOM}{name}\r\n\n{BOM}x")
    expected = [(line,) for name in included for line in (name, "", f"{BOM}x")]
    assert_same_rows(folders.read_text_folder(spark, f"{folder}/"), expected)


@pytest.mark.parametrize("split_bytes", [1, 7, 64])
def test_large_hidden_file_is_read_in_splits(spark, tmp_path, split_bytes):
    lines = ["é" * (number % 23) for number in range(1, 60)]
    (tmp_path / "_a.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "_empty.txt").touch()
    assert_same_rows(
        folders.read_text_folder(spark, str(tmp_path), split_bytes=split_bytes),
        zip(lines),
    )


def test_restored_lines_preserve_leading_bom(spark):
    df = create_small_dataframe(
        spark, [("a.txt", f"{BOM}x")] * 2, "file_path string, line string"
    )
    assert_same_rows(
        folders.read_text_folder(spark, restore.restore_text_folder(df)),
        [(f"{BOM}x",)] * 2,
    )


def test_mail_readers_handle_special_file_names_and_empty_files(spark):
    names = ["_a", ".b", "m:2,S", "ж" * 125, "50%2F +", "x.gz", "cur/1"]
    messages = [("empty", b""), *((name, name.encode()) for name in names)]
    schema = "file_name string, raw_bytes binary"
    folder = restore.restore_mail_folder(
        create_small_dataframe(spark, messages, schema)
    )
    assert_same_rows(folders.read_mail_folder(spark, folder), messages)

    messages += [("ж" * 300, b"too long for a disk")]
    folder = restore.restore_mail_folder(
        create_small_dataframe(spark, messages, schema)
    )
    messages += [
        (name, None)
        for name in ("absent", "cur", "cur/../_a", "_a/b", "/_a", "", "a\0")
    ]
    requested_df = create_small_dataframe(
        spark, [*messages, *messages, (None, None)], schema
    )
    assert_same_rows(folders.read_named_files(requested_df, folder), messages)


def test_generated_sample_ids_are_independent_of_file_splits(spark, tmp_path):
    for name, numbers in {"a": range(700), "b": range(700, 1000)}.items():
        (tmp_path / name).write_text(
            "x,label\n" + "".join(f"{number},1\n" for number in numbers)
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_same_rows(
            files.read_samples(spark, str(tmp_path), ["x"]),
            [(n, float(n), 1.0) for n in range(1000)],
        )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    for name, numbers in {
        "a": range(1, 11),
        "b": range(11, 900),
        "c": range(900, 1001),
    }.items():
        (tmp_path / name).write_text("".join(f"line {number}\n" for number in numbers))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = files.read_numbered_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 5
        assert_same_rows(
            lines_df, [(number, f"line {number}") for number in range(1, 1001)]
        )
        assert_same_rows(lines_df.filter("line = 'line 555'"), [(555, "line 555")])


def test_json_schema_inference_preserves_all_fields_and_records(sample):
    result = sample.result("scan_json")
    types = {
        name: data_type.partition("<")[0]
        for name, data_type in result.dtypes
        if name != "_corrupt_record"
    }
    assert types == dict(sample.sql(JSON_INSPECT_JOB))
    orders_sql = "SELECT CAST(TRY_CAST(line AS JSON) ->> 'orderId' AS BIGINT) FROM purchase_lines WHERE trim(line) <> ''"
    assert_same_rows([(row.orderId,) for row in result.rows], sample.sql(orders_sql))


def test_read_json_disambiguates_fields_differing_only_in_case(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1}\n\n{"ID": "x", "id": 2}\n')
    flat_df = files.read_json(spark, str(tmp_path))
    assert_same_rows(flat_df.select("ID", "id (2)"), [(None, 1), ("x", 2)])
    (tmp_path / "a.json").write_text(
        '{"s": {"id": 1, "ID": 2}, "items": [{"k": 3, "K": 4}]}'
    )
    nested_df = files.read_json(spark, str(tmp_path)).select(
        "s.ID", "s.`id (2)`", "items.K", "items.`k (2)`"
    )
    assert_same_rows(nested_df, [(2, 1, [4], [3])])


@settings(max_examples=3)
@given(st.lists(st.tuples(FIELDS | st.none(), FIELDS), min_size=100, max_size=120))
def test_export_round_trips_in_all_formats(spark, pairs):
    rows = [*pairs, *((text, text) for text in TEXTS)]
    exported_df = sinks.export(
        create_small_dataframe(spark, rows, "a string, b string"),
        workspace.new_scratch_path(spark),
    )
    assert_same_rows(
        exported_df, [(name, *row) for name in sinks.FORMATS for row in rows]
    )


@given(
    st.lists(
        st.tuples(FIELDS | st.none(), FIELDS | st.none(), FIELDS),
        min_size=50,
        max_size=60,
    )
)
def test_embedded_tabs_and_quotes_do_not_shift_columns(spark, rows):
    folder = restore.restore_csv(
        create_small_dataframe(spark, rows, "a string, b string, c string"),
        sep="\t",
        header=False,
    )
    assert_same_rows(
        files.read_snippets(spark, folder),
        [[field or None for field in row] for row in rows],
    )


def test_export_writes_nothing_on_existing_target_or_unknown_format(spark, tmp_path):
    (tmp_path / "avro").mkdir()
    with pytest.raises(FileExistsError):
        sinks.export(spark.range(3), str(tmp_path))
    with pytest.raises(ValueError, match="Unknown format"):
        sinks.export(spark.range(3), str(tmp_path), ["csv", "xls"])
    assert [path.name for path in tmp_path.iterdir()] == ["avro"]


def test_read_table_repartitions_only_large_tables_with_too_few_splits(spark, tmp_path):
    large_table = pa.table({"line": [f"{number:0200}" for number in range(30_000)]})
    pq.write_table(large_table, tmp_path / "one_piece.parquet")
    pq.write_table(large_table.slice(0, 10), tmp_path / "tiny.parquet")
    spark.createDataFrame(large_table).repartition(
        spark.sparkContext.defaultParallelism
    ).write.parquet(str(tmp_path / "many_pieces.parquet"))
    has_shuffle = {
        name: "Exchange" in physical_plan(tables.read_table(spark, str(tmp_path), name))
        for name in ("one_piece", "tiny", "many_pieces")
    }
    assert has_shuffle == {
        "one_piece": spark.sparkContext.defaultParallelism > 1,
        "tiny": False,
        "many_pieces": False,
    }


@pytest.mark.parametrize("count", [1, 2, 5])
def test_batches_contain_each_row_once_in_order(spark, count):
    batches = tables.split_into_batches(
        make_lines_df(spark, ["x"] * 23, first_id=2**62), "line_id", count
    )
    ids = [row.line_id for batch in batches for row in sorted(batch.collect())]
    assert len(batches) == count and ids == list(range(2**62, 2**62 + 23))


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    root = workspace.get_checkpoint_root(spark).removeprefix("file:")
    assert root.startswith(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY, root)
        .removeprefix("file:")
        .rstrip("/")
    )
    assert all(
        root in file for file in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_temporary_tables(spark):
    output_path = workspace.new_scratch_path(spark)
    with workspace.temporary_tables():
        temp_df = workspace.materialize(spark.range(3))
        output_df = workspace.materialize(temp_df, output_path)
    assert output_df.count() == 3 and not any(
        SharedPath(spark, file).exists() for file in temp_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
