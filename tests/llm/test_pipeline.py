"""Tests for the corpus pipeline on a synthetic archive with rows for each filter stage to remove."""

import pytest

import corpus_pipeline
from emberline.operators.frames import create_small_dataframe
from emberline.workspace import materialize
from tests.llm.corpus import make_prose, with_clashing_columns
from tests.support import assert_same_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_archive(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = create_small_dataframe(spark, tables.get(name, []), schema)
        with_clashing_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_text = make_prose(25, 999)
    clean_rows = [(doc_id, make_prose(100, doc_id)) for doc_id in range(100)] + [
        (None, make_prose(100, 500)),
        (100, make_prose(50_000, 501)),
    ]
    removed_by_stage = {
        "toxicity": [
            (doc_id, f"{make_prose(80, doc_id)} zorf blixx")
            for doc_id in range(200, 230)
        ],
        "language": [(300, None), (301, ""), (302, "12345")],
        "near_duplicates": [
            clean_rows[0],
            (400, clean_rows[1][1]),
            (401, clean_rows[2][1] + " more"),
        ],
        "decontamination": [(500, f"{make_prose(300, 502)} {benchmark_text}")],
        "bpe": [],
    }
    remaining_rows = clean_rows + [
        row for rows in removed_by_stage.values() for row in rows
    ]
    rows = [
        (doc_id, text, "xx" if doc_id and doc_id % 2 else None, None)
        for doc_id, text in remaining_rows
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in [*range(80), *range(200, 220)]]
    folder = write_archive(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == list(removed_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        for row in removed_by_stage[name]:
            remaining_rows.remove(row)
        assert_same_rows(docs_df.select("doc_id"), [row[:1] for row in remaining_rows])
        assert name == "bpe" or docs_df.dtypes == input_df.dtypes
    assert docs_df.filter("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_pipeline_handles_empty_or_all_null_input(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(
        spark, write_archive(spark, tmp_path, documents=rows)
    )
    assert [row.n_tokens for row in result_df.collect()] == [0] * len(rows)
