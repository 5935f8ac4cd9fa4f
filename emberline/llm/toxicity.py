"""Toxicity scoring with a weighted lexicon, either hand-written or learned from labels.

A text's *density* is the total weight of its matched terms, normalised by text length. Its score is
``sigmoid(density - lexicon.threshold)``.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    xxhash64,
)

from emberline.functions.sampling import DEFAULT_SEED
from emberline.llm.batches import (
    to_list_array,
    offsets,
    find_run_offsets,
    iter_slices,
    apply_text_udf,
    sanitize_utf8,
)
from emberline.llm.grouping import broadcast_if_small
from emberline.llm.lexicon import STEM_WILDCARD, TextNormalizer, TermMatcher
from emberline.workspace import materialize, temporary_tables

TOXICITY_TYPE = "struct<score: double, terms: array<string>>"
# Benign English phrases containing a word that is also used as an insult.
EXCEPTION_PHRASES = (
    "clown car",
    "clown fish",
    "dumb waiter",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "jerk chicken",
    "knee jerk",
    "maine coon",
    "moby dick",
    "pussy willow",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)
# A match contributes exactly its weight in a text of UNIT_WORDS words. Padding smooths the density of short texts.
UNIT_WORDS, _PADDING_WORDS = 100, 100

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a candidate term.
_MIN_LIFT, _MIN_EVIDENCE = 4, 7
# An exception phrase must appear in at least this many clean examples and in no toxic ones.
_MIN_CLEAN_EXAMPLES = 5
# Limits on the terms, phrases and (example, term) pairs collected to the driver during fitting.
_MAX_CANDIDATES = 20_000
_MAX_EXCEPTIONS = 10_000
_MAX_PAIRS = 2_000_000
_LASSO, _RIDGE = 0.05, 0.05
_TERM_COUNTS_SCHEMA = "term string, toxic bigint, clean bigint"
_WORD_AND_NEXT = re.compile(r"(\S*)( \S+)?")
_WORD_BEFORE = re.compile(r"(?<!\S)\S+ \Z")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (such as ``idiot*``), plus exception phrases that suppress matches."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    threshold: float = 4.0


def score_toxicity(
    documents: DataFrame,
    lexicon: Lexicon,
    text_column: str = "text",
    output_column: str = "toxicity",
) -> DataFrame:
    """Add or replace ``output_column`` with a struct of a ``score`` from 0 to 1 and the distinct matched ``terms``.

    Texts with no matches, including null or empty texts, get the lexicon's lowest score. Texts are not
    truncated, rows are scored independently, and no shuffle is needed.
    """
    return documents.withColumn(output_column, _toxicity_column(text_column, lexicon))


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon,
    text_column: str = "text",
    cutoff: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``cutoff``, preserving all columns."""
    return documents.filter(_toxicity_column(text_column, lexicon)["score"] < cutoff)


@temporary_tables()
def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 20_000,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    seed: int = DEFAULT_SEED,
) -> Lexicon:
    """Learn terms, weights and extra exceptions from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Up to ``examples_per_class`` documents are sampled from each class and deduplicated by text. Spark finds
    the words and stems that are much more frequent in toxic examples, and the phrases in which they are
    benign. A logistic regression with non-negative weights then selects a sparse set of predictive terms.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are treated as toxic. If
    either class has no examples, the lexicon is empty and flags nothing as toxic.
    """
    examples, class_weights = _sample_examples(
        documents, labels, examples_per_class, seed
    )
    terms = _select_candidate_terms(examples) if len(class_weights) == 2 else []
    if not terms:
        return Lexicon({}, exceptions)
    exceptions = [*exceptions, *_find_exception_phrases(examples, terms, exceptions)]

    def make_feature_extractor():
        matcher = TermMatcher(terms, exceptions)

        def extract_features(texts: pa.Array) -> pa.Array:
            bounds, term_ids, values = _term_densities(matcher, texts)
            return pa.StructArray.from_arrays(
                [to_list_array(bounds, term_ids), to_list_array(bounds, values)],
                ["terms", "values"],
            )

        return extract_features

    features = apply_text_udf(
        "text",
        make_feature_extractor,
        "struct<terms: array<bigint>, values: array<double>>",
    )
    table = (
        examples.select("digest", "toxic", features.alias("found"))
        .select("digest", "toxic", "found.*")
        .toArrow()
    )
    table = table.sort_by("digest")
    is_toxic = table["toxic"].to_numpy()
    term_lists = table["terms"].combine_chunks()
    weights, threshold = _fit_weights(
        term_lists.value_parent_indices().to_numpy(),
        term_lists.flatten().to_numpy(),
        table["values"].combine_chunks().flatten().to_numpy(),
        is_toxic,
        np.where(is_toxic, class_weights[True], class_weights[False]),
    )
    return Lexicon(
        {
            terms[term_id]: float(weights[term_id])
            for term_id in np.flatnonzero(weights)
        },
        exceptions,
        threshold,
    )


def _toxicity_column(text_column: str, lexicon: Lexicon) -> Column:
    def make_scorer():
        terms = list(lexicon.weights)
        weights = np.array(list(lexicon.weights.values()), float)
        matcher = TermMatcher(terms, lexicon.exceptions)
        term_names = pa.array(terms, pa.string())

        def score(texts: pa.Array) -> pa.Array:
            bounds, term_ids, values = _term_densities(matcher, texts)
            density = np.bincount(
                np.arange(len(texts)).repeat(np.diff(bounds)),
                weights[term_ids] * values,
                len(texts),
            )
            columns = [
                _sigmoid(density - lexicon.threshold),
                to_list_array(bounds, term_names.take(term_ids)),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "terms"])

        return score

    return apply_text_udf(text_column, make_scorer, TOXICITY_TYPE)


def _term_densities(
    matcher: TermMatcher, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return length-normalised term counts per text in CSR form: row offsets, term ids and values."""
    normalized = matcher.fold(texts.to_pylist())
    matches = matcher.find(normalized)
    pairs, counts = np.unique(matches.texts << 32 | matches.terms, return_counts=True)
    text_indices = pairs >> 32
    lengths = (normalized.word_counts() + _PADDING_WORDS) / (
        UNIT_WORDS + _PADDING_WORDS
    )
    bounds = offsets(np.bincount(text_indices, minlength=len(texts)))
    return bounds, pairs & 0xFFFFFFFF, counts / lengths[text_indices]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _sample_examples(
    documents: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return a stratified sample ``(digest, text, toxic)`` and each class's weight (its inverse sampling rate)."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    labelled = materialize(
        deduped_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    class_weights = {
        toxic: max(1, total / sample_size)
        for toxic, total in labelled.groupBy("toxic").count().collect()
    }
    clean, toxic = (
        labelled.filter(condition).orderBy(xxhash64(lit(seed), "doc_id"))
        for condition in ("NOT toxic", "toxic")
    )
    sampled = materialize(clean.limit(sample_size).union(toxic.limit(sample_size)))
    texts = documents.select("doc_id", sanitize_utf8("text").alias("text")).join(
        broadcast_if_small(sampled), "doc_id"
    )
    deduped_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return (
        materialize(deduped_texts.withColumn("digest", xxhash64("text"))),
        class_weights,
    )


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Select words and stems that are overrepresented in toxic examples, ranked by log-likelihood ratio."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for toxic, texts in _iter_texts_by_class(batches):
            normalized = normalizer(texts.to_pylist())
            counts = Counter()
            words = normalized.words_only()
            for start, end in zip(normalized.text_starts, normalized.text_starts[1:]):
                counts.update(set(words[start:end].split()))
            yield _build_counts_batch(counts, toxic)

    word_counts = materialize(
        _sum_term_counts(examples.mapInArrow(count_words, _TERM_COUNTS_SCHEMA))
    )
    toxic_total, clean_total = word_counts.selectExpr(
        "coalesce(sum(toxic), 0) + 1", "coalesce(sum(clean), 0) + 1"
    ).first()
    lengths = explode(lit(list(_STEM_LENGTHS))).alias("length")
    stems = word_counts.select("*", lengths).filter("length(term) >= length")
    stems = stems.withColumn("term", concat(left("term", "length"), lit(STEM_WILDCARD)))
    # A stem must match several distinct words in toxic examples; otherwise it is redundant with the full word.
    stems = (
        _sum_term_counts(stems, count_if(col("toxic") > 0).alias("words"))
        .filter("words > 2")
        .drop("words")
    )

    toxic = col("toxic")
    clean = col("clean")
    prior = toxic_total / (toxic_total + clean_total)
    llr = sum(
        n * log((n + 1e-9) / (toxic + clean) / rate)
        for n, rate in ((toxic, prior), (clean, 1 - prior))
    )
    is_predictive = (llr >= _MIN_EVIDENCE) & (
        toxic / toxic_total >= _MIN_LIFT * clean / clean_total
    )
    candidates = word_counts.union(stems).filter(
        is_predictive & length("term").between(2, _MAX_TERM_LENGTH)
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(_MAX_CANDIDATES).toArrow()
    cumulative_pairs = np.cumsum(
        top_terms["toxic"].to_numpy() + top_terms["clean"].to_numpy()
    )
    return top_terms["term"].filter(cumulative_pairs <= _MAX_PAIRS).to_pylist()


def _find_exception_phrases(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> list[str]:
    """Find bigrams containing a matched word that are frequent in clean examples and absent from toxic ones."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions)
        for toxic, texts in _iter_texts_by_class(batches):
            normalized, seen = matcher.fold(texts.to_pylist()), set()
            matches = matcher.find(normalized)
            words = normalized.words_only()
            for text_index, start in set(
                zip(matches.texts.tolist(), matches.starts.tolist())
            ):
                word_match = _WORD_AND_NEXT.match(
                    words, start, start + 2 * _MAX_TERM_LENGTH
                )
                if word_match[2]:
                    seen.add((text_index, word_match[0]))
                if previous_word := _WORD_BEFORE.search(
                    words, max(start - _MAX_TERM_LENGTH, 0), start
                ):
                    seen.add((text_index, previous_word[0] + word_match[1]))
            yield _build_counts_batch(Counter(phrase for _, phrase in seen), toxic)

    phrase_counts = _sum_term_counts(
        examples.mapInArrow(count_phrases, _TERM_COUNTS_SCHEMA)
    )
    benign_phrases = phrase_counts.filter(
        (col("toxic") == 0) & (col("clean") >= _MIN_CLEAN_EXAMPLES)
    )
    return [
        row.term
        for row in benign_phrases.orderBy(desc("clean"), "term").take(_MAX_EXCEPTIONS)
    ]


def _iter_texts_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.Array]]:
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for toxic in (False, True):
            yield from (
                (toxic, texts)
                for texts in iter_slices(batch["text"].filter(is_toxic == toxic))
            )


def _build_counts_batch(counts: Counter, toxic: bool) -> pa.RecordBatch:
    frequencies = np.fromiter(counts.values(), np.int64)
    columns = [
        pa.array(list(counts), pa.string()),
        frequencies * toxic,
        frequencies * (not toxic),
    ]
    return pa.record_batch(columns, ["term", "toxic", "clean"])


def _sum_term_counts(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), *extra_aggs
    )


def _fit_weights(
    example_ids: np.ndarray,
    term_ids: np.ndarray,
    values: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a threshold to a sparse density matrix by elastic net coordinate descent.

    Terms enter the active set in growing batches, highest gain first. A word that merely co-occurs with
    toxic terms has no residual left to explain by the time it is considered, so its weight stays zero.
    """
    order = term_ids.argsort(kind="stable")
    example_ids, term_ids, values = example_ids[order], term_ids[order], values[order]
    bounds = find_run_offsets(term_ids)
    columns = {
        term_ids[start]: (example_ids[start:end], values[start:end])
        for start, end in zip(bounds, bounds[1:])
    }
    weights = np.zeros(term_ids.max(initial=0) + 1)
    threshold = Lexicon.threshold
    margins = np.full(len(is_toxic), -threshold)

    def newton_step(
        rows, densities, penalty_gradient: float, penalty_hessian: float
    ) -> float:
        probs = _sigmoid(margins[rows])
        weighted = sample_weights[rows] * densities
        gradient = weighted @ (is_toxic[rows] - probs) - penalty_gradient
        return min(
            max(
                gradient
                / (weighted @ (densities * probs * (1 - probs)) + penalty_hessian),
                -1,
            ),
            1,
        )

    for max_new_terms in (8, 8, 16, 16, 32, 64, 128, 256, 512, 1024, 0):
        residuals = sample_weights * (is_toxic - _sigmoid(margins))
        gains = np.bincount(term_ids, residuals[example_ids] * values, len(weights)) * (
            weights == 0
        )
        candidates = np.argsort(-gains, kind="stable")[:max_new_terms]
        active_set = [*np.flatnonzero(weights), *candidates[gains[candidates] > _LASSO]]
        for _ in range(10):
            for term_id in active_set:
                rows, densities = columns[term_id]
                step = max(
                    newton_step(
                        rows, densities, _LASSO + _RIDGE * weights[term_id], _RIDGE
                    ),
                    -weights[term_id],
                )
                weights[term_id] += step
                margins[rows] += step * densities
            step = newton_step(
                slice(None), 1, _RIDGE * (Lexicon.threshold - threshold), _RIDGE
            )
            threshold, margins = threshold - step, margins + step
            active_set = np.flatnonzero(weights)
    return weights, float(threshold)
