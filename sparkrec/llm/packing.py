"""Packing documents into training sequences along a space-filling curve.

Token ids are hashed to a few-dimensional document vector; the Hilbert key of
its grid cell orders the corpus so that similar documents lie side by side.
The curve is cut into ranges, one per task, and each task fills sequences
with its documents end to end.  Documents are cut where a sequence is full,
so only the last sequence of a range is padded.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import ChunkTable, text_groups
from sparkrec.llm.common import shuffle_partitions, text_of

DIMENSIONS, CELL_BITS = 3, 10
TIE_BITS = 32
#: Documents read per range to place the borders between ranges.
BORDER_SAMPLE = 100
END_ID = 0
SPREAD = 8.0
TOKENS_SCHEMA = "doc_id bigint, key bigint, range int, ids binary"
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

#: The usual split of byte-level BPE: contractions, then letters, digits or signs with one space before them, then spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file with one base64 token and its id per line.

    The JSON file of the same name beside it lists the added tokens, each of
    which is a single id wherever a text holds it.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def word_table(tokenizer: tiktoken.Encoding) -> ChunkTable:
    """A table of space-separated chunks for a byte-level BPE tokenizer.

    The split pattern of these tokenizers always starts a new token at a
    single space between two other characters.  The first chunk of a text has
    no space before it and is marked with one, the others lose theirs.
    """

    def split(text: str) -> list[str]:
        first, *rest = text.split(" ")
        return [" " + first, *rest]

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, allowed_special="all")

    # Looking for added tokens costs a quarter of the time, and few chunks hold one.
    added = re.compile("|".join(map(re.escape, tokenizer.special_tokens_set)) or r"(?!)")

    def encode(chunks: list[str]) -> list[list[int]]:
        ids = lambda text: whole(text) if added.search(text) else tokenizer.encode_ordinary(text)
        return [ids(chunk[1:] if chunk[0] == " " else " " + chunk) for chunk in chunks]

    def separable(chunk: str) -> bool:
        word = chunk[1:] if chunk[:1] == " " else chunk
        return word != "" and not word[0].isspace() and not word[-1].isspace()

    return ChunkTable(split, encode, whole, separable)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, with ``bits`` per dimension."""
    axes = cells.T.astype(np.int64).copy()
    dims = len(axes)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            mirrored = (axes[d] >> level & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axes[d]) & low)
            axes[0] ^= np.where(mirrored, low, swapped)
            axes[d] ^= swapped
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            key = key << 1 | (axes[d] >> level & 1)
    return key


def curve_keys(ids: np.ndarray, sizes: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents whose ids lie end to end in ``ids``."""
    cells = np.zeros((len(sizes), projection.shape[1]), np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        starts = (np.cumsum(sizes) - sizes)[filled]
        means = np.add.reduceat(projection[ids], starts, axis=0) / sizes[filled, None]
        cells[filled] = ((np.tanh(SPREAD * means) + 1) / 2 * ((1 << CELL_BITS) - 1)).astype(np.int64)
    return hilbert_key(cells, CELL_BITS)


def _tokenise(ranks_file: str, borders: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks_file)
        table = word_table(tokenizer)
        projection = np.random.default_rng(0).standard_normal((tokenizer.n_vocab, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for part, texts in text_groups(batch):
                ids, sizes = table.ids_of(texts)
                # Copies share a cell; a hash of their ids orders them, so that ranges can part anywhere among them.
                key = curve_keys(ids, sizes, projection) << TIE_BITS | part.column("hash").to_numpy() >> TIE_BITS & (1 << TIE_BITS) - 1
                ids = np.insert(ids, np.cumsum(sizes), END_ID)
                offsets = np.concatenate([[0], np.cumsum(sizes + 1)]) * 4
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                place = np.searchsorted(np.array(borders, np.int64), key, side="right").astype(np.int32)
                yield pa.record_batch([part.column("doc_id"), pa.array(key), pa.array(place), packed], names=["doc_id", "key", "range", "ids"])

    return run


def fill_sequences(batches: Iterator[pa.RecordBatch], length: int, first_sequence: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents of a stream, laid end to end into sequences of ``length`` ids."""
    position = 0
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch.column("ids").buffers()[1], np.int32)[batch.column("ids").offset:][: batch.num_rows + 1]) // 4
        starts = position + np.cumsum(sizes) - sizes
        end = position + int(sizes.sum())
        cuts = np.union1d(starts, np.arange(-(-position // length) * length, end, length))
        lengths = np.diff(np.append(cuts, end))
        doc = np.searchsorted(starts, cuts, side="right") - 1
        data = b"".join(batch.column("ids").to_pylist())
        offsets = (np.append(cuts, end) - position) * 4
        ids = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        yield pa.record_batch(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(cuts - starts[doc]), pa.array(lengths), ids, pa.array(sizes[doc].astype(np.int64)),
             pa.array(first_sequence + cuts // length), pa.array(cuts % length)],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        position = end


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 1024) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers.  A document is its ids and one end id 0, so null and empty texts
    are a single id.  ``start`` counts the document's ids before the piece,
    ``offset`` those of the sequence before it.  Repeated rows are packed as
    separate documents; other columns are ignored.  The result depends on the
    rows and the number of shuffle partitions, not on how the input is stored;
    only rows without an id are ordered by their place in it.
    """
    doc_id = F.col("doc_id").cast("bigint")
    unique = F.coalesce(doc_id, -1 - F.monotonically_increasing_id())
    rows = docs.select(doc_id.alias("doc_id"), F.xxhash64(unique, text_of(docs)).alias("hash"), text_of(docs).alias("text"))
    ranges = shuffle_partitions(docs)
    share = BORDER_SAMPLE * ranges / max(1, docs.count())
    # The upper half of the hash orders copies, so the lower half draws the sample.
    sample = rows.filter(F.col("hash").bitwiseAND((1 << TIE_BITS) - 1) < int(min(1.0, share) * (1 << TIE_BITS)))
    quantiles = F.percentile("key", F.array(*[F.lit(i / ranges) for i in range(1, ranges)])).cast("array<bigint>")
    borders = sample.mapInArrow(_tokenise(ranks_file, []), TOKENS_SCHEMA).agg(quantiles.alias("b")).first()["b"] if ranges > 1 else []
    placed = rows.mapInArrow(_tokenise(ranks_file, list(borders or [])), TOKENS_SCHEMA).repartitionById(ranges, F.col("range"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fill_sequences(batches, length, TaskContext.get().partitionId() << 32)

    return placed.sortWithinPartitions("key", "doc_id").select("doc_id", "ids").mapInArrow(pack, PIECE_SCHEMA)
