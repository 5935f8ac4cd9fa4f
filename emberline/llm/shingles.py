"""Word shingling, MinHash sketches and exact intersection sizes for shingle sets."""

from itertools import pairwise

import numpy as np
import xxhash

from emberline.llm.batches import offsets, find_run_offsets
from emberline.llm.characters import CharacterTable, to_code_points, is_word_character

SKETCH_TOKENS = 256
# Chunk sizes: shingles per MinHash pass, and membership matrix columns per multiplication.
_SKETCH_STEP, _MATRIX_COLUMNS = 1024, 2048


class Shingler:
    """Convert each text to a sorted array of distinct 64-bit shingle hashes.

    Words are lowercased runs of letters, marks and digits. A text with fewer than ``width`` words yields one
    shorter shingle. A text with no words yields a hash of the whole text, so it only matches identical texts.
    """

    def __init__(self, width: int):
        self._width = width
        self._letters = CharacterTable(
            lambda character: is_word_character(character) and ord(character.lower()[0])
        )

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        code_points, text_starts = to_code_points(texts)
        letters = self._letters(code_points)
        starts, ends = find_run_offsets(letters > 0)[1:-1].reshape(-1, 2).T
        lengths = ends - starts
        word_offsets = offsets(lengths)
        char_positions = np.arange(word_offsets[-1]) - word_offsets[:-1].repeat(lengths)
        hash_terms = (
            _hash_multipliers(lengths.max(initial=0)).take(char_positions)
            * letters[letters > 0]
        )
        word_hashes = _mix64(np.add.reduceat(hash_terms, word_offsets[:-1]))

        # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
        bounds = np.searchsorted(starts, text_starts)
        padding = self._width - 1
        padded = np.insert(word_hashes, bounds[1:].repeat(padding), 0)
        weights = enumerate(_hash_multipliers(self._width))
        hashes = _mix64(
            sum(
                padded[shift : len(padded) - padding + shift] * weight
                for shift, weight in weights
            )
        )
        shingle_sets = []
        for text_index, (text, (start, end)) in enumerate(
            zip(texts, pairwise(bounds.tolist()))
        ):
            if start == end:
                shingle_sets.append(
                    np.array([xxhash.xxh3_64_intdigest(text.encode())], np.uint64)
                )
            else:
                padded_start = start + text_index * padding
                sorted_hashes = np.sort(
                    hashes[padded_start : padded_start + max(end - start - padding, 1)]
                )
                shingle_sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
        return shingle_sets


class MinHashSketcher:
    """Sketch a set as the top 16 bits of its minimum shingle under each of ``SKETCH_TOKENS`` hash functions."""

    def __init__(self, seed: int):
        self._orders = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(SKETCH_TOKENS, 1), dtype=np.uint32
            )
            | 1
        )

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        # Reduce large sets in chunks: the global minimum is the minimum of the per-chunk minima.
        while len(shingles) > _SKETCH_STEP:
            chunk_starts = range(0, len(shingles), _SKETCH_STEP)
            shingles = np.concatenate(
                [
                    self._firsts(shingles[start : start + _SKETCH_STEP])
                    for start in chunk_starts
                ]
            )
        return (self._firsts(shingles) >> 48).astype("<u2")

    def _firsts(self, shingles: np.ndarray) -> np.ndarray:
        return shingles[(self._orders * (shingles.astype(np.uint32) | 1)).argmin(1)]


def compute_intersection_sizes(
    sets: list[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Return pairwise intersection sizes of ``sets[rows]`` and ``sets[columns]``. Not valid for self-pairs."""
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    doc_freqs = np.diff(find_run_offsets(shingles[order]))
    # Skip shingles that occur in only one set, since they cannot contribute to an intersection.
    set_indices = np.arange(len(sets)).repeat([len(hashes) for hashes in sets])[
        order[(doc_freqs > 1).repeat(doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = offsets(doc_freqs)
    intersection_sizes = np.zeros((len(sets[rows]), len(sets[columns])))
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        counts = doc_freqs[start : start + _MATRIX_COLUMNS]
        membership = np.zeros((len(sets), len(counts)), np.float32)
        membership[
            set_indices[bounds[start] : bounds[start + len(counts)]],
            np.arange(len(counts)).repeat(counts),
        ] = 1
        intersection_sizes += membership[rows] @ membership[columns].T
    return intersection_sizes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_multipliers(count: int) -> np.ndarray:
    return _mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1
