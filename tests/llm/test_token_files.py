"""Tests for token files, checked against the tokenizers library and the expected byte encoding."""

import json
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from emberline.llm import queries, token_files
from emberline.llm.vocabulary import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    is_ascending,
    make_prose,
    make_random_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, session_settings


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(queries.BYTE_TOKENIZER)


def reference_token_ids(
    tokenizer: str, texts: list, end_id: int = 0
) -> list[list[int]]:
    encodings = Tokenizer.from_str(tokenizer).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def test_encode_values_separates_control_and_data_bytes():
    control, data = token_files.encode_values(np.array([1, 256, 65_536, 2**32 - 1, 7]))
    assert (
        list(control) == [0b11_10_01_00, 0]
        and bytes(data).hex(" ") == "01 00 01 00 00 01 ff ff ff ff 07 00 00 00"
    )


@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
        | st.integers(0, 2**32 - 1)
    )
)
def test_encode_decode_round_trip(values):
    encoded = token_files.encode_values(np.array(values, np.uint32))
    assert token_files.decode_values(*encoded, len(values)).tolist() == values


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_distinct_word_encoding_matches_full_text_encoding(name):
    texts = make_random_texts(5000)
    tokenizer = read_tokenizer(name)
    encoded = token_files._HuggingFaceEncoder(tokenizer)(
        [pa.array(texts), pa.array([""])]
    )
    actual = [[*ids, 0] for batch in encoded for ids in batch.to_arrow().to_pylist()]
    assert actual == reference_token_ids(tokenizer, [*texts, ""])


def test_sample_data_round_trip(spark, sample, tokenizer):
    doc_ids, texts = zip(
        *sample.sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    expected, offset = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer, texts)):
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_same_rows(queries.stored_tokens(spark, sample.folder), expected)


@pytest.mark.parametrize("end_id, add_prefix_space", [(0, False), (70_000, True)])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer, end_id, add_prefix_space
):
    config = json.loads(tokenizer)
    config["pre_tokenizer"]["add_prefix_space"] = add_prefix_space
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(100_000, 1),
        "twice",
        "twice",
        "other",
        "no id",
    ]
    doc_ids = [*range(5, 4 - len(EDGE_CASE_TEXTS), -1), 9, 9, 9, None]
    folder = str(tmp_path / "tokens")
    docs_df = with_clashing_columns(make_documents(spark, texts, doc_ids))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            token_files.write_token_files(
                docs_df, folder, json.dumps(config), end_id, file_bytes=1
            ).count()
            > 4
        )
    stored_rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    expected = reference_token_ids(json.dumps(config), texts, end_id)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored_rows], zip(doc_ids, expected)
    )
    assert stored_rows[0].doc_id is None and is_ascending(
        [row.doc_id for row in stored_rows[1:]]
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(row.ids) for row in stored_rows]
    ).tolist()
    token_counts = Counter(token for ids in expected for token in ids)
    ranking = json.loads((tmp_path / "tokens/ranking.json").read_text())
    assert is_ascending([(-token_counts[token], token) for token in ranking])


def test_empty_input_writes_no_token_files(spark, tmp_path, tokenizer):
    assert token_files.write_token_files(
        make_documents(spark, []), str(tmp_path / "tokens"), tokenizer
    ).isEmpty()
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_read_raises_on_corrupt_file(spark, tmp_path, tokenizer):
    token_files.write_token_files(
        make_documents(spark, ["some words"]), str(tmp_path / "tokens"), tokenizer
    )
    [path] = (tmp_path / "tokens").glob("*.tokens")
    for content, expected_error in (
        (path.read_bytes()[:-1] + b"\xff", "damaged block"),
        (token_files.MAGIC, "manifest"),
    ):
        path.write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()
