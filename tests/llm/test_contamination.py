"""Test the containment search against a brute-force comparison of documents and benchmark items."""

import random
from unittest.mock import patch

import pytest

from emberline.llm import contamination, grouping, queries
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    make_documents,
    make_random_words,
    make_prose,
    shingle_set,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    item_sets = [
        (item_id, shingles)
        for item_id, text in items
        if (shingles := shingle_set(text))
    ]
    doc_sets = [(doc_id, shingle_set(text)) for doc_id, text in docs]
    scores = [
        (doc_id, item_id, len(shingles & doc_shingles) / len(shingles))
        for doc_id, doc_shingles in doc_sets
        for item_id, shingles in item_sets
    ]
    return [row for row in scores if row[2] >= threshold]


def test_sample_matches_brute_force(spark, sample):
    docs = sample.sql("SELECT doc_id, text FROM documents")
    matches = brute_force_contamination(
        docs, sample.sql("SELECT item_id, text FROM benchmark")
    )
    scores_by_doc = {
        doc_id: [score for matched_id, _, score in matches if matched_id == doc_id]
        for doc_id, _ in docs
    }
    expected = [
        (doc_id, bool(scores), len(scores), max(scores, default=0.0))
        for doc_id, scores in scores_by_doc.items()
    ]
    assert len(matches) > 5
    assert_same_rows(queries.contaminated_documents(spark, sample.folder), expected)


@pytest.mark.parametrize(
    "threshold, broadcast_rows", [(0.8, grouping.BROADCAST_ROWS), (0.5, 0)]
)
def test_detects_partial_contamination_across_item_sizes(
    spark, threshold, broadcast_rows
):
    rng = random.Random(1)
    items = [
        make_random_words(size, size)
        for size in (5, 6, 9, 12, 13, 14, 20, 21, 37, 68, 69, 300, 2000)
    ]
    items += [
        "which of the following is the best answer".split() + make_random_words(9, seed)
        for seed in range(500, 520)
    ]
    texts = [
        f"{make_prose(150_000, 0)} {' '.join(items[0]).upper()}",
        " ".join(word for item in items for word in item),
    ]
    for seed in range(3000, 3400):
        words = rng.choice(items)
        prefix = words[: round(len(words) * rng.uniform(0.4, 1.1))]
        texts.append(
            f"{make_prose(rng.randrange(50), seed)} {', '.join(prefix)}\n{' '.join(prefix[:6] * 3)}"
        )
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    with patch.object(grouping, "BROADCAST_ROWS", broadcast_rows):
        result_df = contamination.find_contamination(
            make_documents(spark, texts),
            create_small_dataframe(spark, items, ITEMS_SCHEMA),
            threshold,
        )
    assert_same_rows(
        result_df.drop("row_hash"),
        brute_force_contamination(list(enumerate(texts)), items, threshold),
    )


def test_handles_nulls_duplicates_and_short_texts(spark):
    leaked_text = make_prose(20, 1)
    items_df = create_small_dataframe(
        spark,
        [
            (None, leaked_text),
            (1, leaked_text),
            (1, leaked_text),
            (2, None),
            (3, ""),
            (4, "too short"),
        ],
        ITEMS_SCHEMA,
    )
    texts = [leaked_text, "too short", leaked_text, leaked_text, "clean", None, ""]
    doc_ids = [None, None, 1, 1, 1, 2, 3]
    docs_df = with_clashing_columns(make_documents(spark, texts, doc_ids))
    items_df = with_clashing_columns(items_df)
    expected_flags = [
        (
            doc_id,
            text == leaked_text,
            2 * (text == leaked_text),
            float(text == leaked_text),
        )
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert_same_rows(contamination.flag_contaminated(docs_df, items_df), expected_flags)
    clean_df = contamination.drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in zip(doc_ids, texts) if row[1] != leaked_text],
    )


def test_handles_empty_inputs(spark):
    items_df = create_small_dataframe(spark, [(0, make_prose(9, 1))], ITEMS_SCHEMA)
    empty_items_df = create_small_dataframe(spark, [], ITEMS_SCHEMA)
    assert (
        contamination.drop_contaminated(
            make_documents(spark, [make_prose(9, 1)]), empty_items_df
        ).count()
        == 1
    )
    assert (
        contamination.flag_contaminated(make_documents(spark, []), items_df).collect()
        == []
    )
