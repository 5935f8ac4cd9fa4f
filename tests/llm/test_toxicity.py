"""Tests for lexicon matching and fitting. All insults here are synthetic test data."""

import random
import re

import numpy as np
import pytest

from emberline.llm import queries, toxicity
from emberline.llm.lexicon import TermMatcher
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    make_documents,
    make_random_words,
    make_prose,
    with_clashing_columns,
)

TERMS = ["idiot", "loser", "trash", "stupid*", "shut up", "ass", "fail"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t id!ot ｉｄｉｏｔ id​i\xadot іdіоt", ["idiot"] * 5),
        ("l0$3r 1oser tr@sh a$$", ["loser", "loser", "trash", "ass"]),
        ("idiot$$$ idiot@example.com", ["idiot"] * 2),
        ("idiotic closer class 455 fall", []),
        ("stupidity 5tup1d", ["stupid*"] * 2),
        ("shut \n  up", ["shut up"]),
        ("the tr4sh  can is full", []),
        ("trash. Can you? trash cannon", ["trash"] * 2),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, expected):
    matcher = TermMatcher(TERMS, toxicity.EXCEPTION_PHRASES)
    matches = matcher.find(matcher.fold(["​  ", text, ""]))
    assert [TERMS[term_idx] for term_idx in matches.terms] == expected and set(
        matches.texts
    ) <= {1}


def test_matcher_agrees_with_per_term_regex_search():
    terms = [*set(make_random_words(200, 1)), "kalo*", "mi*"]
    texts = [make_prose(500, seed) for seed in range(10)]
    matcher = TermMatcher(terms)
    matches = matcher.find(matcher.fold(texts))
    patterns = [
        rf"\b{term[:-1]}" if term.endswith("*") else rf"\b{term}\b" for term in terms
    ]
    expected = [
        (i, j)
        for i, text in enumerate(texts)
        for j, pattern in enumerate(patterns)
        for _ in re.findall(pattern, text)
    ]
    assert sorted(zip(matches.texts, matches.terms)) == expected


def test_scores_are_length_normalized_and_defined_for_edge_cases(spark):
    lexicon = toxicity.Lexicon({"idiot": 4.0, "loser": 1.0})
    text_with_toxic_suffix = make_prose(300_000, 1) + " idiot" * 3000
    texts = [
        None,
        "",
        "idiot",
        "idiot",
        "loser",
        "idiot " + make_prose(900, 2),
        text_with_toxic_suffix,
    ]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    scores = [
        row.toxicity.score
        for row in toxicity.score_toxicity(docs_df, lexicon).orderBy("doc_id").collect()
    ]
    weights, word_counts = np.array(
        [[0, 0, 4, 4, 1, 4, 12_000], [0, 0, 1, 1, 1, 901, 303_000]]
    )
    assert scores == pytest.approx(
        1 / (1 + np.exp(4 - weights * 200 / (word_counts + 100)))
    )
    filtered_df = toxicity.drop_toxic(docs_df, lexicon)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1, 4, 5]


def test_fit_lexicon_learns_terms_and_exceptions(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(900):
        insults = rng.choices(["zorf", "blixx", "qwump"], k=2)
        words = make_random_words(80, doc_id) + (
            insults
            if doc_id % 5 == 0
            else ["zorf berry"] * 2 if doc_id % 30 == 1 else []
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (5000, 1),
    ]
    docs_df = with_clashing_columns(make_documents(spark, [*texts, None]))
    lexicon = toxicity.fit_lexicon(
        docs_df,
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        examples_per_class=400,
    )
    assert "zorf berry" in lexicon.exceptions and len(lexicon.weights) < 10
    retained_ids = {
        row.doc_id for row in toxicity.drop_toxic(docs_df, lexicon).collect()
    }
    assert retained_ids == {doc_id for doc_id in range(900) if doc_id % 5} | {900}


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a b"], [(0, 1)]), ([None, "?"], [(0, 1), (1, 0)])]
)
def test_insufficient_training_data_yields_empty_lexicon(spark, texts, labels):
    docs_df = make_documents(spark, texts)
    lexicon = toxicity.fit_lexicon(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert not lexicon.weights and toxicity.drop_toxic(docs_df, lexicon).count() == len(
        texts
    )


def test_held_out_f1_score(spark, sample):
    labels = dict(sample.sql("SELECT doc_id, toxic FROM labels"))
    rows = queries.document_toxicity(spark, sample.folder).collect()
    assert [(len(rows),)] == sample.sql("SELECT count(*) FROM documents")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    label_pred_pairs = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    assert 2 * label_pred_pairs.all(1).sum() / label_pred_pairs.sum() >= 0.8
