"""Tokenizer file helpers and batch encoding with word-level deduplication."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberline.llm.batches import to_list_array, offsets, iter_slices

# Pre-tokenizer split patterns that drop whitespace and never match across it.
WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
_WORDS_PER_RUN = 512
# Non-ASCII whitespace characters.
_UNICODE_SPACES = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder`` (default ``$TOKENIZER_DIR``). Tasks receive it in their closure."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name).read_text(encoding="utf-8")


def byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_codes)
        )
        for byte in range(256)
    ]


class TokenLists(NamedTuple):
    """Lists of token ids, stored as a flat array with offsets."""

    ids: np.ndarray
    bounds: np.ndarray

    def gather(self, indices: np.ndarray, bounds: np.ndarray) -> "TokenLists":
        """Select the lists at ``indices`` and concatenate them within each group delimited by ``bounds``."""
        selected = to_list_array(self.bounds, self.ids).take(indices)
        return TokenLists(
            selected.values.to_numpy(), selected.offsets.to_numpy()[bounds]
        )

    def to_arrow(self, packed: bool = False) -> pa.Array:
        """Convert to an Arrow array of integer lists, or of little-endian uint32 bytes if ``packed``."""
        return (
            self.to_bytes("<u4")
            if packed
            else to_list_array(self.bounds, self.ids.astype(np.int32, copy=False))
        )

    def to_bytes(self, dtype: str) -> pa.BinaryArray:
        """Serialize each list to bytes using the given NumPy dtype."""
        values = np.ascontiguousarray(self.ids, dtype)
        starts = pa.array(
            self.bounds.astype(np.int64) * values.itemsize, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, starts, pa.py_buffer(values)]
        )


def ids_type(packed: bool) -> str:
    """Return the Spark type of the output of ``TokenLists.to_arrow``."""
    return "binary" if packed else "array<int>"


def encode_by_words(
    texts: pa.Array, encode: Callable[[pa.Array], TokenLists]
) -> Iterator[TokenLists]:
    """Encode each distinct word once and yield the texts' token ids in small batches.

    Texts are split before a space or newline that does not follow whitespace, and before a period or comma
    that follows a-z. ``encode`` must not depend on context across these boundaries; see ``splits_at_spaces``.
    """
    word_lists, bound_lists = zip(*map(_split_into_words, iter_slices(texts)))
    dictionary_array = pa.chunked_array(word_lists).dictionary_encode().combine_chunks()
    del word_lists
    pa.default_memory_pool().release_unused()
    encoded = encode(dictionary_array.dictionary)
    indices = dictionary_array.indices.to_numpy()
    for bounds in bound_lists:
        yield encoded.gather(indices[: bounds[-1]], bounds)
        indices = indices[bounds[-1] :]


def encode_in_runs(
    words: pa.Array, encode: Callable[[pa.Array], TokenLists], token_lengths: np.ndarray
) -> TokenLists:
    """Encode words with fewer tokenizer calls by concatenating them wherever ``encode_by_words`` would split.

    ``token_lengths`` comes from ``get_token_byte_lengths`` and is used to find where each word's tokens end.
    """
    data, starts = _bytes_and_offsets(words)
    is_joined = _word_boundary_mask(data)[starts]
    is_joined[::_WORDS_PER_RUN] = False
    ids = encode(_to_string_array(data, starts[~is_joined])).ids
    return TokenLists(ids, np.searchsorted(offsets(token_lengths[ids]), starts))


def get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's length in bytes, or None if the tokens may not reproduce the input exactly."""
    model = config["model"]
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or len(get_pre_tokenizer_steps(config)) != 1
    ):
        return None
    has_word_markers = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    if has_word_markers or not all(
        character in model["vocab"] for character in byte_alphabet()
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of words and each text's offset into it."""
    data, text_starts = _bytes_and_offsets(texts)
    is_boundary = _word_boundary_mask(data)
    is_boundary[text_starts] = True
    word_starts = np.flatnonzero(is_boundary)
    return _to_string_array(data, word_starts), np.searchsorted(
        word_starts, text_starts
    )


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = texts.cast(pa.string())
    starts = np.frombuffer(
        strings.buffers()[1], np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def _to_string_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end offset, marking where ``encode_by_words`` splits."""
    previous, current = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_non_ascii = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    for space in map(str.encode, _UNICODE_SPACES):
        after_space = after_non_ascii
        for distance, byte in enumerate(reversed(space), 1):
            after_space = after_space[data[after_space - distance] == byte]
        is_boundary[after_space] = False
    is_boundary[1:-1] |= (
        ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    return is_boundary


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens are matched literally and contain no whitespace."""
    options = ("lstrip", "rstrip", "single_word", "normalized")
    tokens = config["added_tokens"]
    return not any(token[option] for token in tokens for option in options) and all(
        token["content"].split() == [token["content"]] for token in tokens
    )


def get_pre_tokenizer_steps(config: dict) -> list[dict]:
    """Return the pre-tokenizer steps from a tokenizer config."""
    return _get_component_steps(config["pre_tokenizer"], "pretokenizers")


def splits_at_spaces(config: dict) -> bool:
    """Return whether this tokenizer is known to be compatible with ``encode_by_words``."""
    *split_steps, last_step = get_pre_tokenizer_steps(config) or [{}]
    if (
        last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or config["model"].get("dropout")
    ):
        return False
    normalizes_locally = all(
        step["type"] in ("NFC", "Lowercase")
        or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
        for step in _get_component_steps(config["normalizer"], "normalizers")
    )
    drops_spaces = [
        step.get("pattern", {}).get("Regex") in WORD_PATTERNS
        and step["invert"]
        and step["behavior"] == "Removed"
        for step in split_steps
    ]
    has_known_split = drops_spaces == [True] or (
        not split_steps and last_step.get("use_regex", True)
    )
    may_split_added_tokens = any(
        mark in token["content"] for token in config["added_tokens"] for mark in ".,"
    )
    return (
        normalizes_locally
        and has_known_split
        and not may_split_added_tokens
        and has_plain_added_tokens(config)
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])
