"""Byte-pair encoding and decoding that give the results of the tokenizers library.

Instead of merging word by word, a task merges all distinct words of a large piece of its partition
together. An index maps each adjacent pair of symbols to all its positions. The ranks that occur are
applied in ascending order, each to all its positions at once, and only the pairs next to those positions
are indexed anew. The library is used for normalising and splitting, so its Unicode tables apply.

A null text is encoded as the empty one, which has no tokens. Rows are independent of each other, and
nothing is shuffled.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from emberline.llm.batches import (
    to_list_array,
    offsets,
    find_run_offsets,
    iter_slices,
    apply_text_iterator_udf,
)
from emberline.llm.characters import CharacterTable, to_code_points
from emberline.llm.vocabulary import (
    TokenLists,
    byte_alphabet,
    encode_by_words,
    has_plain_added_tokens,
    ids_type,
    get_pre_tokenizer_steps,
    splits_at_spaces,
)

# Text whose words share one index.
INDEX_BYTES = 16 << 20
_INDEX_STEP = 1 << 18
_GAP = -1


def encode(
    documents: DataFrame, tokenizer: str, text_column: str = "text", out: str = "ids"
) -> DataFrame:
    """Add, or replace, the column ``out`` with each text's token ids. ``tokenizer`` is a tokenizer file's JSON.

    No special tokens are added and nothing is truncated or padded. Special tokens in a text keep their ids.
    """
    vocabulary = Vocabulary(tokenizer)

    def transform(pieces: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(TokenLists.to_arrow, BpeEncoder(vocabulary)(pieces))

    return documents.withColumn(
        out, apply_text_iterator_udf(text_column, transform, "array<int>", INDEX_BYTES)
    )


def decode(
    rows: DataFrame, tokenizer: str, ids_column: str = "ids", out: str = "decoded"
) -> DataFrame:
    """Add, or replace, the column ``out`` with the text of each list of ids, special tokens included.

    Null and unknown ids are skipped, and a null list gives the empty string.
    """
    vocabulary = Vocabulary(tokenizer)

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return vocabulary.decode(
            TokenLists(id_lists.flatten().fill_null(_GAP).to_numpy(), offsets(sizes))
        )

    return rows.withColumn(out, decoded(ids_column))


def round_trip(
    documents: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    out: str = "tokens",
    packed: bool = False,
) -> DataFrame:
    """``encode`` and ``decode`` in one pass, as a struct column ``(n_tokens, ids, decoded)``.

    If ``packed``, the ids are the bytes of little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary(tokenizer)

    def transform(pieces: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in BpeEncoder(vocabulary)(pieces):
            columns = [
                np.diff(encoded.bounds).astype(np.int64),
                encoded.to_arrow(packed),
                vocabulary.decode(encoded),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids", "decoded"])

    returns = f"struct<n_tokens: bigint, ids: {ids_type(packed)}, decoded: string>"
    return documents.withColumn(
        out, apply_text_iterator_udf(text_column, transform, returns, INDEX_BYTES)
    )


class Vocabulary:
    """The tokens and merges of a tokenizer file, as lookup tables."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        _validate_tokenizer_config(config)
        model = config["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        numbers = model["vocab"]
        self.alphabet = {
            token: n
            for token, n in numbers.items()
            if len(token.removesuffix(self.word_end)) == 1
        }
        self.splitter = json.dumps(
            config
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        self.splits_at_spaces = splits_at_spaces(config)

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (numbers[left], numbers[right], numbers[left + right])
            for left, right in pairs
        ]
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        self.size = max([*numbers.values(), *self.added.values()], default=0) + 1
        made_at = np.full(self.size, -1)
        ranks = np.arange(len(merges))
        np.maximum.at(made_at, self.merges[:, 2], ranks)
        if (made_at[self.merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "Each merge must come after all merges that make its two parts"
            )
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self._pair_ranks = np.append(keys.argsort(), _GAP).astype(np.int32)
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

        self.joins_bytes = config["decoder"] is not None
        byte_of = {character: byte for byte, character in enumerate(byte_alphabet())}
        tokens = [None] * self.size
        for token, number in (numbers | self.added).items():
            is_spelled_in_bytes = self.joins_bytes and all(
                character in byte_of for character in token
            )
            tokens[number] = (
                bytes(map(byte_of.get, token))
                if is_spelled_in_bytes
                else token.encode()
            )
        self.tokens = pa.array(tokens, pa.binary())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge for each pair of symbols, or -1."""
        keys = left.astype(np.int64) << 32 | right
        found = self._pair_keys.searchsorted(keys)
        return np.where(self._pair_keys[found] == keys, self._pair_ranks[found], _GAP)

    def decode(self, encoded: TokenLists) -> pa.Array:
        """The text of each list. Without a decoder in the file, that is its tokens with spaces between."""
        ids, bounds = encoded
        is_token = np.append(
            self.tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        is_known = is_token[ids.clip(-1, self.size)]
        if not is_known.all():
            ids = ids[is_known]
            bounds = offsets(is_known)[bounds]
        joined = pc.binary_join(
            to_list_array(bounds, self.tokens.take(ids)),
            b"" if self.joins_bytes else b" ",
        )
        if self.joins_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())


class BpeEncoder:
    """Encodes arrays of texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        splitter = Tokenizer.from_str(vocabulary.splitter)
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._pre_tokenize = splitter.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner = CharacterTable(
            lambda character: vocabulary.alphabet.get(character, _GAP) + 1
        )
        self._final = CharacterTable(
            lambda character: vocabulary.alphabet[character + vocabulary.word_end]
        )

    def __call__(self, pieces: Iterable[pa.Array]) -> Iterator[TokenLists]:
        """The ids of all texts in order, some texts at a time."""
        for texts in pieces:
            if self._vocabulary.splits_at_spaces:
                yield from encode_by_words(texts, self._encode)
            else:
                yield self._encode(texts)

    def _encode(self, texts: pa.Array) -> TokenLists:
        """Merge the distinct words of the texts, and put each text together from those and from added tokens."""
        words, choices, bounds = self._split(texts)
        codes, starts = to_code_points(words)
        symbols = self._inner(codes).view(np.int32) - 1
        symbols[starts[1:] - 2] = self._final(codes[starts[1:] - 2])
        del words, codes
        _PairIndex(symbols, self._vocabulary).merge_all()
        left = np.flatnonzero(symbols != _GAP)
        ids = np.concatenate(
            [np.array(list(self._vocabulary.added.values()), np.int32), symbols[left]]
        )
        sizes = np.concatenate(
            [
                np.ones(len(self._vocabulary.added), np.int64),
                np.diff(np.searchsorted(left, starts)),
            ]
        )
        return TokenLists(ids, offsets(sizes)).gather(choices, bounds)

    def _split(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct words, and each text as a list of numbers that count added tokens first and then those words."""
        added = {token: number for number, token in enumerate(self._vocabulary.added)}
        words = {}
        choices = array("i")
        bounds = array("i", [0])
        for text in (
            text for piece in iter_slices(texts, 1 << 16) for text in piece.to_pylist()
        ):
            for part in self._added.split(text):
                if part in added:
                    choices.append(added[part])
                else:
                    for word, _ in self._pre_tokenize(self._normalize(part)):
                        choices.append(words.setdefault(word, len(added) + len(words)))
            bounds.append(len(choices))
        return list(words), np.array(choices), np.array(bounds)


class _PairIndex:
    """Merges a linked list of symbols in place. Words are kept apart by gaps, and merged symbols become gaps.

    A pair is known by its rank. Its list may hold positions that a merge has since changed, which are
    dropped when the rank's turn comes.
    """

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary):
        self._symbols = symbols
        self._vocabulary = vocabulary
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols) - 1, _INDEX_STEP):
            self._index(
                np.arange(
                    start, min(start + _INDEX_STEP, len(symbols) - 1), dtype=np.int32
                )
            )

    def merge_all(self) -> None:
        symbols = self._symbols
        following = self._next
        preceding = self._previous
        while self._active:
            rank = heappop(self._active)
            left, right, merged = self._vocabulary.merges[rank].tolist()
            at = np.concatenate(self._positions.pop(rank))
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
            if not len(at):
                continue
            if left == right:
                at = self._without_overlaps(np.unique(at))
            absorbed = following[at]
            symbols[at], symbols[absorbed] = merged, _GAP
            following[at] = following[absorbed]
            preceding[following[at]] = at
            self._index(np.concatenate([at, preceding[at]]))

    def _without_overlaps(self, at: np.ndarray) -> np.ndarray:
        """In a run of equal symbols, every other pair from the left."""
        numbers = np.arange(len(at))
        run_starts = np.maximum.accumulate(
            numbers * (self._previous[at] != np.roll(at, 1))
        )
        return at[(numbers - run_starts) % 2 == 0]

    def _index(self, at: np.ndarray) -> None:
        """Add the pairs that start at these positions to the lists of their ranks."""
        ranks = self._vocabulary.ranks(self._symbols[at], self._symbols[self._next[at]])
        order = np.flatnonzero(ranks >= 0)
        order = order[ranks[order].argsort()]
        at, ranks = at[order], ranks[order]
        bounds = find_run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._active, rank)
            self._positions[rank].append(at[start:end])


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    last_split = get_pre_tokenizer_steps(config)[-1:]
    options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    if (
        model["type"] != "BPE"
        or options
        or [step["type"] for step in last_split] != ["ByteLevel"]
    ):
        raise ValueError(
            f"Only plain byte-level BPE is supported, not {', '.join(options) or 'this model'}"
        )
    if (config["decoder"] or {"type": "ByteLevel"})[
        "type"
    ] != "ByteLevel" or not has_plain_added_tokens(config):
        raise ValueError(
            "Only the byte-level decoder, or none, and literal added tokens are supported"
        )
