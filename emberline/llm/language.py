"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. Its candidate languages are those seen with that script
during training, and they are scored by character n-grams. The Viterbi algorithm then finds the best
label sequence for a text's words, applying a penalty to each language switch.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, map_from_arrays, struct

from emberline.functions.sampling import deterministic_uniform
from emberline.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    offsets,
    find_run_offsets,
    iter_slices,
    apply_text_iterator_udf,
    sanitize_utf8,
)
from emberline.llm.characters import CharacterTable, to_code_points

UNDETERMINED = "und"
LANGUAGE_TYPE = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"
# The main Unicode blocks of each script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# A language is a candidate for a script if at least this fraction of its letters use that script.
MIN_SCRIPT_SHARE = 0.02
# One weight per hash bucket and language, which caps the model size at 64 MB.
BUCKETS, MAX_LANGUAGES = 1 << 16, 256

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_EXCLUDED_SCORE = -1e6
_BACKGROUND_WEIGHT = 0.01
_SPAN_FIELDS = ["start", "end", "lang"]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of frequency, each with a row of n-gram weights and a row of script flags."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    examples_per_language: int = 10_000,
) -> LanguageModel:
    """Fit a language identification model on labelled texts. Rows with a null or ``und`` label are ignored.

    Languages with more than ``examples_per_language`` rows are downsampled to about that size by text hash.
    N-grams are counted on the executors and only the totals are collected. With no training examples,
    the model has no languages.
    """
    input_df = documents.select(
        sanitize_utf8(text_column).alias("text"),
        col(label_column).cast("string").alias("lang"),
    )
    labelled_df = input_df.filter(col("lang") != UNDETERMINED)
    row_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_column} names more than {MAX_LANGUAGES} languages"
        )
    languages = list(row_counts)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _WordTokenizer()
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals = sum(
                    tokenizer(text_slice.to_pylist()).feature_counts()
                    for text_slice in iter_slices(texts)
                )
                indices = np.flatnonzero(totals)
                yield pa.record_batch(
                    {
                        "cell": indices + languages.index(language) * len(totals),
                        "n": totals[indices],
                    }
                )

    counts = np.zeros((len(languages), BUCKETS + _NUM_SCRIPTS))
    if languages:
        sample_rates = map_from_arrays(
            lit(languages),
            lit([examples_per_language / n for n in row_counts.values()]),
        )
        sampled_df = labelled_df.filter(
            deterministic_uniform("text") < sample_rates[col("lang")]
        )
        feature_sums = (
            sampled_df.mapInArrow(count_features, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts.flat[feature_sums[0].to_numpy()] = feature_sums[1].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(1, keepdims=True), 1)
        for part in np.hsplit(counts, [BUCKETS])
    )
    background = (ngram_freqs.sum(0) + 1 / BUCKETS) / (len(languages) + 1)
    # Each letter produces three n-grams, so each n-gram gets a third of the weight.
    weights = (
        np.log((1 - _BACKGROUND_WEIGHT) * ngram_freqs / background + _BACKGROUND_WEIGHT)
        / 3
    )
    return LanguageModel(
        languages, weights.astype(np.float32), script_freqs >= MIN_SCRIPT_SHARE
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    output_column: str = "language",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add or replace ``output_column`` with a ``LANGUAGE_TYPE`` struct. Reads each text in full, without a shuffle.

    ``lang`` is the model language whose spans cover the most letters; ties go to the more frequent language.
    ``score`` is its fraction of the letters times its probability over them. ``spans`` use zero-based,
    end-exclusive code point offsets. Words in a script that no model language uses form ``und`` spans, and a
    text with only such words gets the most frequent language with score 0. A text that is null or has no
    letters is ``und`` with score 0, as is every text if the model has no languages.
    """
    return documents.withColumn(
        output_column, _language_column(text_column, model, switch_penalty)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.2,
    text_column: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: any model language), preserving all columns."""
    scored_df = documents.select(
        struct("*").alias("row"),
        _language_column(text_column, model, switch_penalty).alias("found"),
    )
    is_target_language = col("found.lang").isin(
        model.languages if languages is None else languages
    )
    return scored_df.filter(
        is_target_language & (col("found.score") >= min_score)
    ).select("row.*")


def viterbi_spans(
    scores: np.ndarray, text_bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode a batch of texts and return each span's first word index and label, in order.

    ``scores`` has shape ``(labels, words)``; ``text_bounds`` holds the word offsets of the texts.
    """
    num_words = scores.shape[1]
    has_words = np.diff(text_bounds) > 0
    is_text_start = np.zeros(num_words, bool)
    is_text_start[text_bounds[:-1][has_words]] = True
    score_gaps = _compute_path_score_gaps(
        scores, is_text_start, penalty, max(32, isqrt(int(np.diff(text_bounds).max())))
    )

    # A new span starts where keeping the same label would cost more than switching from the best path.
    is_span_start = is_text_start | (np.roll(score_gaps, 1, axis=1) < -penalty)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(num_words, dtype=np.int32), axis=1
    )
    span_labels = np.full(num_words, -1)
    last_words = text_bounds[1:][has_words] - 1
    while len(last_words):
        labels = score_gaps[:, last_words].argmax(0)
        first_words = backpointers[labels, last_words]
        span_labels[first_words] = labels
        last_words = first_words[~is_text_start[first_words]] - 1
    starts = np.flatnonzero(span_labels >= 0)
    return starts, span_labels[starts]


def _compute_path_score_gaps(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: float, chunk_size: int
) -> np.ndarray:
    """Return the best path score for each label and word, relative to the best overall path to that word.

    Words are split into chunks that are processed together with vectorized NumPy calls. A chunk is recomputed
    until its initial state matches the previous chunk's final state. The initial state's influence fades quickly,
    so one recomputation is usually enough. The result is identical to a sequential forward pass.
    """
    num_labels, num_words = scores.shape
    num_chunks = -(-num_words // chunk_size)
    padding = (0, num_chunks * chunk_size - num_words)
    step_scores = (
        np.pad(scores, ((0, 0), padding))
        .reshape(num_labels, num_chunks, chunk_size)
        .transpose(2, 0, 1)
    )
    continuation_mask = (
        np.pad(~is_text_start, padding).reshape(num_chunks, chunk_size).T
    )
    score_gaps = np.empty((num_labels, num_chunks, chunk_size), scores.dtype)
    initial_states = np.zeros((num_labels, num_chunks), scores.dtype)
    stale_chunks = np.arange(num_chunks)
    while len(stale_chunks):
        states = np.ascontiguousarray(step_scores[:, :, stale_chunks])
        prev_state = initial_states[:, stale_chunks]
        for state, is_continuation in zip(states, continuation_mask[:, stale_chunks]):
            state += np.maximum(prev_state, -penalty) * is_continuation
            state -= state.max(0)
            prev_state = state
        score_gaps[:, stale_chunks] = states.transpose(1, 2, 0)
        final_states = np.maximum(score_gaps[:, :-1, -1], -penalty)
        stale_chunks = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(0)
        )
        initial_states[:, 1:] = final_states
    return score_gaps.reshape(num_labels, -1)[:, :num_words]


class _WordBatch(NamedTuple):
    """Tokenized words for a batch of texts. ``starts`` are offsets within each word's own text."""

    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    grams: list[np.ndarray]

    def feature_counts(self) -> np.ndarray:
        script_counts = np.bincount(self.scripts, self.lengths, _NUM_SCRIPTS).astype(
            np.int64
        )
        return np.concatenate(
            [np.bincount(np.concatenate(self.grams), minlength=BUCKETS), script_counts]
        )


class _WordTokenizer:
    def __init__(self):
        self._scripts = CharacterTable(_get_script_id)
        self._letters = CharacterTable(
            lambda character: _get_script_id(character) and ord(character.lower()[0])
        )

    def __call__(self, texts: list[str]) -> _WordBatch:
        code_points, text_starts = to_code_points(texts)
        scripts = self._scripts(code_points)
        letters = self._letters(code_points)
        run_offsets = find_run_offsets(scripts)
        is_word = scripts[run_offsets[:-1]] > 0
        starts = run_offsets[:-1][is_word]
        lengths = np.diff(run_offsets)[is_word]
        text_bounds = np.searchsorted(starts, text_starts)
        # Hash each letter's unigram, bigram (with the previous letter) and centred trigram. Zero marks a word boundary.
        is_letter = letters[1:-1] > 0
        hashes = 0
        ngrams = []
        for shifted_letters in (letters[1:-1], letters[:-2], letters[2:]):
            hashes = (hashes + shifted_letters[is_letter] + 1) * np.uint32(0x9E3779B1)
            ngrams.append((hashes // ((1 << 32) // BUCKETS)).astype(np.intp))
        relative_starts = starts - np.repeat(text_starts[:-1], np.diff(text_bounds))
        return _WordBatch(
            text_bounds, relative_starts, lengths, scripts[starts], ngrams
        )


def _get_script_id(character: str) -> int:
    """Return the 1-based script ID of a letter or mark, or 0 for other characters and marks outside the listed blocks."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= ord(character) <= last for first, last in ranges):
            return script_id
    return _NUM_SCRIPTS - 1 if character.isalpha() else 0


def _language_column(text_column: str, model: LanguageModel, penalty: float) -> Column:
    def identify_slices(text_slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _WordTokenizer()
        return (
            _identify_batch(texts.to_pylist(), tokenizer, model, penalty)
            for texts in text_slices
        )

    # Intermediate arrays have one row per language, so use smaller slices for models with many languages.
    return apply_text_iterator_udf(
        text_column,
        identify_slices,
        LANGUAGE_TYPE,
        SLICE_BYTES // (1 + len(model.languages) // 16),
    )


def _score_words(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return word log-likelihoods with one row per language, plus a final ``und`` row for unknown scripts."""
    is_candidate = np.vstack([model.scripts, ~model.scripts.any(0)]).take(
        words.scripts, axis=1
    )
    scores = np.where(is_candidate, np.float32(0), np.float32(_EXCLUDED_SCORE))
    word_offsets = offsets(words.lengths)[:-1]
    for lang_index in np.flatnonzero(is_candidate[:-1].any(1)):
        letter_scores = sum(
            model.weights[lang_index].take(ngrams) for ngrams in words.grams
        )
        scores[lang_index] += (
            np.add.reduceat(letter_scores, word_offsets) * is_candidate[lang_index]
        )
    return scores


def _identify_batch(
    texts: list[str], tokenizer: _WordTokenizer, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = tokenizer([text if any(map(str.isalpha, text)) else "" for text in texts])
    scores = _score_words(words, model)
    first_words, labels = viterbi_spans(scores, words.text_bounds, penalty)
    last_words = np.append(first_words, scores.shape[1])[1:] - 1
    span_bounds = np.searchsorted(first_words, words.text_bounds)
    rows = np.arange(len(texts))
    span_rows = np.repeat(rows, np.diff(span_bounds))

    und_label = len(model.languages)
    letter_counts = np.zeros((len(texts), und_label + 1))
    np.add.at(
        letter_counts, (span_rows, labels), np.add.reduceat(words.lengths, first_words)
    )
    total_letters = letter_counts.sum(1)
    letter_counts[:, und_label] = 0
    best_labels = np.where(total_letters > 0, letter_counts.argmax(1), und_label)
    logits = np.zeros_like(letter_counts)
    is_best = labels == best_labels[span_rows]
    np.add.at(
        logits,
        span_rows[is_best],
        np.add.reduceat(scores, first_words, axis=1, dtype=float).T[is_best],
    )
    odds = np.exp(logits - logits.max(1, keepdims=True))
    confidence = (
        letter_counts[rows, best_labels]
        / np.maximum(total_letters, 1)
        * odds[rows, best_labels]
        / odds.sum(1)
    )

    names = pa.array([*model.languages, UNDETERMINED])
    char_bounds = (
        words.starts[first_words],
        words.starts[last_words] + words.lengths[last_words],
    )
    spans = pa.StructArray.from_arrays(
        [*(pa.array(bound, pa.int32()) for bound in char_bounds), names.take(labels)],
        _SPAN_FIELDS,
    )
    return pa.StructArray.from_arrays(
        [names.take(best_labels), confidence, to_list_array(span_bounds, spans)],
        ["lang", "score", "spans"],
    )
