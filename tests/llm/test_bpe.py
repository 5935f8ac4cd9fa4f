"""Test byte-pair encoding and decoding against the tokenizers library."""

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from emberline.llm import bpe, queries
from emberline.llm.vocabulary import read_tokenizer
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    make_random_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer(request):
    return read_tokenizer(request.param)


def reference_round_trip(tokenizer: str, texts: list) -> list[tuple[list[int], str]]:
    reference = Tokenizer.from_str(tokenizer)
    id_lists = [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return list(
        zip(id_lists, reference.decode_batch(id_lists, skip_special_tokens=False))
    )


def test_sample_matches_reference(spark, sample):
    doc_ids, texts = zip(*sample.sql("SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (ids, decoded) in zip(
            doc_ids, reference_round_trip(read_tokenizer(queries.WORD_TOKENIZER), texts)
        )
    ]
    assert_same_rows(queries.encoded_documents(spark, sample.folder), expected)


def test_random_texts_match_reference(tokenizer):
    texts = make_random_texts(5000)
    vocabulary = bpe.Vocabulary(tokenizer)
    [encoded] = bpe.BpeEncoder(vocabulary)([pa.array(["sliced off", *texts])[1:]])
    actual = zip(encoded.to_arrow().to_pylist(), vocabulary.decode(encoded).to_pylist())
    assert vocabulary.splits_at_spaces and list(actual) == reference_round_trip(
        tokenizer, texts
    )


def test_edge_cases_match_reference(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(200_000, 1),
        make_prose(20_000, 2).replace(" ", ""),
        "twice",
        "twice",
    ]
    rows = with_clashing_columns(make_documents(spark, texts))
    rows = (
        bpe.round_trip(bpe.decode(bpe.encode(rows, tokenizer), tokenizer), tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.ids, row.decoded) for row in rows] == reference_round_trip(
        tokenizer, texts
    )
    assert all(
        tuple(row.tokens) == (len(row.ids), row.ids, row.decoded) for row in rows
    )


def test_handles_empty_input_and_null_text(spark, tokenizer):
    assert bpe.round_trip(make_documents(spark, []), tokenizer).collect() == []
    assert tuple(
        bpe.round_trip(make_documents(spark, [None]), tokenizer).first().tokens
    ) == (0, [], "")


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(spark, tokenizer):
    df = create_small_dataframe(
        spark, [(0, None), (1, [-5, 300, None, 10**6, 127])], "n int, ids array<int>"
    )
    actual = [row.decoded for row in bpe.decode(df, tokenizer).orderBy("n").collect()]
    assert actual == ["", Tokenizer.from_str(tokenizer).decode([300, 127])]


def test_rejects_unsupported_tokenizers(tokenizer):
    config = json.loads(tokenizer)
    for override in ({"dropout": 0.1}, {"merges": config["model"]["merges"][::-1]}):
        with pytest.raises(ValueError):
            bpe.Vocabulary(json.dumps(config | {"model": config["model"] | override}))
