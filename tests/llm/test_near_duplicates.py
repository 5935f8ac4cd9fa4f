"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from emberline.llm import grouping, links, near_duplicates, queries
from emberline.llm.near_duplicates import ChosenPathConfig
from emberline.llm.shingles import Shingler, MinHashSketcher
from tests.llm.corpus import (
    make_documents,
    make_random_words,
    make_prose,
    shingle_set,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(
    texts: dict[int, str], threshold: float = 0.8
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        candidate_sets = (shingle_set(text, width) for width in range(5, 0, -1))
        shingle_sets[doc_id] = frozenset(
            next(filter(None, candidate_sets), [text or ""])
        )
    inverted_index, neighbours = defaultdict(list), {}
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for doc_id, shingles in shingle_sets.items():
        overlap_counts = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbours[doc_id] = [
            other_id
            for other_id, n in overlap_counts.items()
            if n / (len(shingles) + len(shingle_sets[other_id]) - n) >= threshold
        ]
    cluster_ids, canonical_ids = {}, {}
    for doc_id in shingle_sets:
        canonical_ids.setdefault(shingle_sets[doc_id], doc_id)
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = doc_id
                stack += neighbours[node]
    return [
        (
            doc_id,
            cluster_ids[doc_id],
            canonical_ids[shingles],
            len(neighbours[doc_id]),
            len(
                {shingle_sets[other_id] for other_id in neighbours[doc_id]} - {shingles}
            ),
        )
        for doc_id, shingles in shingle_sets.items()
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}x{i}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_near_duplicates(
        dict(sample.sql("SELECT doc_id, text FROM documents"))
    )
    assert any(n_linked_texts for *_, n_linked_texts in expected)
    assert_same_rows(queries.similar_documents(spark, sample.folder), expected)


def test_dense_clusters_templates_chains_and_edge_cases_match_brute_force(spark):
    base_words = make_random_words(150, 1)
    long_doc_words = make_random_words(60_000, 2)
    chain_words = make_random_words(400, 3)
    texts = [replace_random_words(base_words, seed % 4, seed) for seed in range(500)]
    texts += [f"{make_prose(60, 4)} {make_prose(30, seed)}" for seed in range(100, 900)]
    texts += [
        f"{make_prose(60, 4)} {make_prose(30, seed)} more" for seed in range(100, 130)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, 300, 0),
        " ".join(long_doc_words[:30_000]) + " " + make_prose(30_000, 5),
    ]
    texts += [None, "", "!!!", "???", "two words", "Two, words!", "two words more"]
    texts += [
        make_prose(12, 6),
        make_prose(14, 6),
        make_prose(11, 7),
        make_prose(13, 7),
    ]
    result_df = near_duplicates.jaccard_join(
        with_clashing_columns(make_documents(spark, texts))
    )
    assert_same_rows(result_df, brute_force_near_duplicates(dict(enumerate(texts))))


def test_counts_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    num_duplicates = 30_000
    tile_row_counts = []
    original_tiles = links._tiles

    def tiles_spy(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(links, "_tiles", tiles_spy)
    # The last text is a near-duplicate of all the others, but is too long to be in the cluster core.
    texts = [f"{make_prose(60, 1)} visitor {i}" for i in range(num_duplicates)] + [
        f"{make_prose(60, 1)} {make_prose(10, 2)}"
    ]
    result_df = near_duplicates.jaccard_join(make_documents(spark, texts + texts[:1]))
    summary_df = result_df.groupBy("class_id", "n_links", "n_linked_texts").count()
    assert_same_rows(
        summary_df, [(0, num_duplicates + 1, num_duplicates, num_duplicates + 2)]
    )
    assert num_duplicates < tile_row_counts[0] < 1.01 * num_duplicates


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 0.9])
def test_all_core_pairs_meet_jaccard_threshold(threshold):
    rng = np.random.default_rng(0)
    centre = np.arange(60)
    candidate_sets = [
        np.setxor1d(centre, rng.choice(90, rng.integers(30), replace=False))
        for _ in range(400)
    ]
    core_sets = [
        set(candidate)
        for candidate in candidate_sets
        if links.is_in_core(candidate, centre, threshold)
    ]
    min_similarity = min(
        len(left & right) / len(left | right)
        for left, right in combinations(core_sets, 2)
    )
    assert threshold <= min_similarity < threshold + 0.15


def test_meets_target_recall_for_isolated_pairs_at_threshold(spark):
    texts = [make_prose(size, seed) for seed in range(600) for size in (44, 54)]
    config = ChosenPathConfig(recall=0.9)
    assert config.runs < ChosenPathConfig().runs
    linked_count = (
        near_duplicates.jaccard_join(make_documents(spark, texts), config)
        .filter("n_links = 1")
        .count()
    )
    assert 0.87 <= linked_count / len(texts) < 1


@pytest.mark.parametrize("broadcast_rows", [grouping.BROADCAST_ROWS, 0])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    text = make_prose(100, 1)
    other_text = make_prose(100, 2)
    rows = [
        (3, text),
        (1, text + " more"),
        (2, text),
        (4, other_text),
        (4, other_text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs_df = with_clashing_columns(
        make_documents(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (4,), (None,), (5,)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.jaccard_join(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("words", [24, 400, 6000])
def test_minhash_estimates_jaccard_similarity(words):
    texts = [
        make_prose(size, seed)
        for seed in range(40)
        for size in (words, (words + 4) // 2)
    ]
    sketches = np.array(list(map(MinHashSketcher(1), Shingler(5)(texts))))
    estimates = (sketches[::2] == sketches[1::2]).mean(1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.02) and estimates.std() < 0.045


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"recall": 1}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        ChosenPathConfig(**options)
