"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte each. Ranks
are encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): one to four data bytes per value, plus a
separate control byte holding the lengths of every four values. Decoding maps each control byte to byte
positions through a lookup table, which lets NumPy scatter all data bytes in one step.

A folder holds ``ranking.json`` (the token id for each rank), a Parquet ``manifest``, and ``*.tokens`` files
whose names sort in document order. Each file is ``MAGIC`` followed by little-endian blocks of whole documents:

    u32 document count, u64 token count, u64 data byte count, u32 CRC-32 of the rest of the block
    per document: i64 id, u8 null id flag, u32 token count
    ceil(token count / 4) control bytes, then the data bytes
"""

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from emberline.filesystem import SharedPath
from emberline.llm.batches import offsets, iter_slices, apply_text_iterator_udf
from emberline.llm.file_sets import (
    TARGET_FILE_BYTES,
    FileChunk,
    read_files,
    read_manifest,
    write_files,
)
from emberline.llm.vocabulary import (
    TokenLists,
    encode_by_words,
    encode_in_runs,
    ids_type,
    get_token_byte_lengths,
    splits_at_spaces,
)
from emberline.workspace import materialize, temporary_tables

MAGIC = b"EMBTOK01"
_BLOCK_HEADER = "<IQQI"
_HEADER_BYTES = struct.calcsize(_BLOCK_HEADER)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?"), ("tokens", "<u4")])
# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four values.
_CONTROL_BYTE_MASKS = np.array(
    [
        [byte % 4 <= control >> byte // 4 * 2 & 3 for byte in range(16)]
        for control in range(256)
    ]
)
# Bytes of text per encoding batch. Words are deduplicated within each batch.
_ENCODE_BYTES = 32 << 20


@temporary_tables()
def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write to a new folder in document id order, and return the manifest.

    ``tokenizer`` is a tokenizer file's JSON; no special tokens are added and nothing is truncated or padded.
    Null or empty texts produce only ``end_id``. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Token frequency ties are broken by token id. Other columns are ignored, and an
    empty table produces no token files. Texts are encoded once, and only the ids are shuffled.
    """
    SharedPath(documents.sparkSession, folder).make_folder()
    vocab_size = max(*Tokenizer.from_str(tokenizer).get_vocab().values(), end_id) + 1
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"

    def encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, bounds in _HuggingFaceEncoder(tokenizer)(text_batches):
            terminated_ids = np.insert(ids.astype(dtype), bounds[1:], end_id)
            yield TokenLists(terminated_ids, bounds + np.arange(len(bounds))).to_bytes(
                dtype
            )

    encoded = documents.select(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(text_column).alias("text_hash"),
        apply_text_iterator_udf(text_column, encode, "binary", _ENCODE_BYTES).alias(
            "ids"
        ),
    )
    # A unique row id avoids skew by letting the sort spread identical rows across tasks.
    staged = materialize(
        encoded.withColumn("number", monotonically_increasing_id()), compression="zstd"
    )
    rank_to_id = _rank_tokens_by_frequency(staged, vocab_size, dtype)
    SharedPath(documents.sparkSession, f"{folder}/ranking.json").publish_text(
        json.dumps(rank_to_id.tolist())
    )
    id_to_rank = rank_to_id.argsort().astype("<u4")

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[FileChunk]:
        for batch in batches:
            start = 0
            for packed in iter_slices(batch["ids"]):
                ids, bounds = _unpack(packed, dtype)
                yield FileChunk(
                    _encode_block(
                        batch["id"][start : start + len(packed)],
                        np.diff(bounds),
                        id_to_rank[ids],
                    ),
                    len(ids),
                )
                start += len(packed)

    ordered = staged.orderBy("id", "text_hash", "number").select("id", "ids")
    return write_files(
        ordered, folder, ".tokens", encode_blocks, lambda name: MAGIC, file_bytes
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one ``(doc_id, start, n_tokens, ids)`` row per document; ``start`` is its token offset in the corpus.

    If ``packed``, ids are returned as little-endian uint32 bytes. A corrupt file fails the read.
    """
    rank_to_id = np.array(
        json.loads(SharedPath(spark, f"{folder}/ranking.json").read_text()), np.int32
    )

    def decode(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
        start = entry["start"]
        for index, ranks in _read_blocks(stream, entry["file"]):
            bounds = offsets(index["tokens"])
            doc_ids = pa.array(index["id"].copy(), mask=index["is_null"].copy())
            ids = TokenLists(rank_to_id[ranks], bounds).to_arrow(packed)
            columns = [doc_ids, start + bounds[:-1], np.diff(bounds), ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            start += len(ranks)
        if start != entry["start"] + entry["items"]:
            raise OSError(
                f"{entry['file']} does not hold the number of tokens in the manifest"
            )

    # The unpartitioned window is cheap because the manifest has only one row per file.
    tokens_before = F.sum("items").over(Window.orderBy("file")) - col("items")
    files = read_manifest(spark, folder).withColumn("start", tokens_before)
    return read_files(
        files,
        folder,
        decode,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type(packed)}",
    )


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes, zero-padding to a multiple of four values."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[position::4] << 2 * position for position in range(4))
    return control, padded.view(np.uint8).compress(
        _CONTROL_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values from the output of ``encode_values``."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_CONTROL_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")[:count]


class _HuggingFaceEncoder:
    """Encode text arrays with ``tokenizers``. Single-threaded, since Spark already runs one task per core."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer)
        self._by_words = splits_at_spaces(config)
        self._token_bytes = get_token_byte_lengths(config)

    def __call__(self, text_batches: Iterable[pa.Array]) -> Iterator[TokenLists]:
        for texts in text_batches:
            if self._by_words:
                yield from encode_by_words(texts, self._encode_words)
            else:
                yield from map(self._encode, iter_slices(texts))

    def _encode_words(self, words: pa.Array) -> TokenLists:
        if self._token_bytes is None:
            return self._encode(words)
        return encode_in_runs(words, self._encode, self._token_bytes)

    def _encode(self, texts: pa.Array) -> TokenLists:
        ids, token_counts = [np.zeros(0, np.int32)], []
        for chunk in iter_slices(texts, 1 << 14):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            token_counts += map(len, id_lists)
        return TokenLists(np.concatenate(ids), offsets(token_counts))


def _unpack(packed: pa.Array, dtype: str) -> TokenLists:
    values = packed.to_pylist()
    ids = np.frombuffer(b"".join(values), dtype)
    return TokenLists(ids, offsets([len(value) for value in values]) // ids.itemsize)


def _rank_tokens_by_frequency(
    staged: DataFrame, vocab_size: int, dtype: str
) -> np.ndarray:
    """Return all vocabulary ids by descending corpus frequency. Each task pre-aggregates to one row per id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for packed in chain.from_iterable(
            iter_slices(batch["ids"]) for batch in batches
        ):
            totals += np.bincount(_unpack(packed, dtype).ids, minlength=vocab_size)
        yield pa.record_batch(
            {"token": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    sums = (
        staged.select("ids")
        .mapInArrow(count_tokens, "token bigint, n bigint")
        .groupBy("token")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return np.argsort(-counts, kind="stable")


def _encode_block(
    doc_ids: pa.Array, token_counts: np.ndarray, ranks: np.ndarray
) -> bytes:
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    index = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), is_null, token_counts], dtype=_DOCUMENT_DTYPE
    )
    control, data = encode_values(ranks)
    body = b"".join(part.tobytes() for part in (index, control, data))
    return (
        struct.pack(_BLOCK_HEADER, len(index), len(ranks), len(data), zlib.crc32(body))
        + body
    )


def _read_blocks(
    stream: BinaryIO, file_name: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if stream.read(len(MAGIC)) != MAGIC:
        raise OSError(f"{file_name} is not a token file")
    while len(header := stream.read(_HEADER_BYTES)) == _HEADER_BYTES:
        num_docs, num_tokens, data_bytes, checksum = struct.unpack(
            _BLOCK_HEADER, header
        )
        *split_points, body_size = np.cumsum(
            [num_docs * _DOCUMENT_DTYPE.itemsize, -(-num_tokens // 4), data_bytes]
        ).tolist()
        body = stream.read(body_size)
        if zlib.crc32(body) != checksum:
            raise OSError(f"{file_name} has a damaged block")
        index, control, data = np.split(np.frombuffer(body, np.uint8), split_points)
        yield index.view(_DOCUMENT_DTYPE), decode_values(control, data, num_tokens)
