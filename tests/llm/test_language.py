"""Test language identification against exhaustive search and held-out labels."""

from itertools import pairwise, product

import numpy as np
import pytest

from emberline.llm import language, queries
from emberline.llm.batches import offsets
from emberline.operators.frames import create_small_dataframe
from tests.llm.corpus import make_documents, make_prose, with_clashing_columns

SYLLABLES = {
    "aa": "ka lo mi ru te",
    "bb": "sch ung ei pf ör",
    "cc": "да ни ко ры жу",
    "dd": "日本 の です 語 か",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_prose(60, seed, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    rows += [
        (make_prose(60, 9, syllables=SYLLABLES["aa"]), "aa"),
        (None, "aa"),
        ("unlabelled", None),
        ("123", "und"),
    ]
    return language.fit_language_model(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def predict_languages(spark, model, texts):
    predictions_df = language.identify_language(
        with_clashing_columns(make_documents(spark, texts)), model
    )
    return [row.language for row in predictions_df.orderBy("doc_id").collect()]


def path_score(scores, labels, penalty):
    return scores[labels, range(len(labels))].sum() - penalty * sum(
        a != b for a, b in pairwise(labels)
    )


def viterbi_labels(scores, bounds, penalty):
    starts, labels = language.viterbi_spans(scores, bounds, penalty)
    return labels.repeat(np.diff(starts, append=scores.shape[1]))


@pytest.mark.parametrize("penalty", [0, 1.5, 40])
def test_viterbi_matches_exhaustive_search(penalty):
    bounds = offsets([0, 1, 7, 0, 6, 7, 5, 7, 7, 0])
    scores = np.random.default_rng(1).normal(size=(3, bounds[-1]))
    predicted_labels = viterbi_labels(scores, bounds, penalty)
    for start, end in pairwise(np.unique(bounds)):
        doc_scores = scores[:, start:end]
        best_score = max(
            path_score(doc_scores, list(labels), penalty)
            for labels in product(range(3), repeat=end - start)
        )
        assert path_score(
            doc_scores, predicted_labels[start:end], penalty
        ) == pytest.approx(best_score)


@pytest.mark.parametrize("penalty", [2, 30, 1000])
def test_viterbi_is_exact_on_long_sequences(penalty):
    scores = np.random.default_rng(2).normal(size=(4, 3000))
    best_scores = np.zeros(4)
    for step_scores in scores.T:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + step_scores
    assert path_score(
        scores, viterbi_labels(scores, offsets([3000]), penalty), penalty
    ) == pytest.approx(best_scores.max())


def test_splits_mixed_language_text_into_spans(spark, model):
    segments = [
        make_prose(size, 77, syllables=syllables)
        for syllables, size in zip(SYLLABLES.values(), (20, 50, 1, 5))
    ]
    text = "😀 " + ". ".join(segments)
    [prediction] = predict_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == list(zip(SYLLABLES, segments))
    assert prediction.lang == "bb" and 0.5 < prediction.score < 0.9


def test_handles_edge_case_texts(spark, model):
    long_mixed_text = (
        make_prose(2_000, 1, syllables=SYLLABLES["aa"])
        + " "
        + make_prose(200_000, 2, syllables=SYLLABLES["bb"])
    )
    predictions = predict_languages(
        spark,
        model,
        [None, "", "12 + 3 ́", "שלום עולם", long_mixed_text, "KALOMI", "KALOMI"],
    )
    assert [(row.lang, row.score) for row in predictions[:4]] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("aa", 0),
    ]
    assert [span.lang for span in predictions[3].spans] == ["und"]
    assert predictions[4].lang == "bb" and predictions[4].spans[-1].end == len(
        long_mixed_text
    )
    assert predictions[5] == predictions[6] and predictions[5].lang == "aa"


def test_filter_keeps_identified_rows_and_preserves_columns(spark, model):
    docs_df = with_clashing_columns(
        make_documents(
            spark, ["kalomi rute", "данико", None, "42", "שלום"], [None, 1, 2, 3, 4]
        )
    )
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {None, 1}
    assert [
        row.doc_id
        for row in language.filter_by_language(docs_df, model, ["cc"]).collect()
    ] == [1]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.fit_language_model(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    assert [
        (row.lang, row.score)
        for row in predict_languages(spark, empty_model, ["word", None])
    ] == [("und", 0)] * 2
    assert predict_languages(spark, model, []) == []


def test_held_out_accuracy(spark, sample):
    true_labels = dict(sample.sql("SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, sample.folder).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
