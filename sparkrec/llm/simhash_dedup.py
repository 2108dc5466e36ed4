"""Near-duplicate groups of documents by SimHash fingerprints and Golay keys.

Fingerprints of 64 bits link when at most two bits differ.  They are cut into
three segments; of two differing bits at most one falls into one of some two
neighbouring segments while the other of the two is equal.  A key therefore
joins one exact segment with a codeword near the next one: the perfect Golay
code of length 23 gives each segment the index of its nearest codeword, and
segments three bits away from it also get the five codewords at four bits,
so that segments one bit apart always share an index.  Fingerprints that share
a key are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import text_groups
from sparkrec.llm.common import NO_ID, text_of
from sparkrec.llm.components import connected_components
from sparkrec.operators.common import broadcast_if_small, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Buckets with more fingerprints than this are linked through one-bit neighbours instead of pairs.
PAIRED_BUCKET = 64
HASH_ROWS = 65_536

CODE_LENGTH, MESSAGE_BITS = 23, 12
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip((ends - lengths).tolist(), ends[span:].tolist())]
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASH_ROWS):
        bits = np.array(hashes[at:at + HASH_ROWS], "<u8").view(np.uint8)
        set_in += np.unpackbits(bits, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator."""
    out, remainder = np.zeros(words.shape, np.int64), 1
    for bit in range(CODE_LENGTH):
        out ^= np.where(words >> bit & 1, remainder, 0)
        remainder <<= 1
        if remainder >> (CODE_LENGTH - MESSAGE_BITS):
            remainder ^= GENERATOR
    return out


def golay_errors() -> np.ndarray:
    """For each syndrome the error patterns to nearby codewords, one or six, filled up with -1."""
    table = np.full((1 << (CODE_LENGTH - MESSAGE_BITS), 6), -1, np.int64)
    used = np.zeros(len(table), np.int64)
    least = np.zeros(len(table), np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_LENGTH), weight)], np.int64)
        for pattern, syndrome in zip(patterns.tolist(), _syndrome(patterns).tolist()):
            if not used[syndrome]:
                least[syndrome] = weight
            if weight < 4 or least[syndrome] == 3:
                table[syndrome, used[syndrome]] = pattern
                used[syndrome] += 1
    return table


def golay_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key of the fingerprints."""
    prints = prints.view(np.uint64)
    cut = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for family, exact in enumerate(cut):
        near = cut[(family + 1) % len(cut)]
        patterns = errors[_syndrome(near)]
        row, col = np.nonzero(patterns >= 0)
        codeword = (near[row] ^ patterns[row, col]) >> (CODE_LENGTH - MESSAGE_BITS)
        rows.append(row)
        keys.append((exact[row] << MESSAGE_BITS | codeword) * len(cut) + family)
    return np.concatenate(rows), np.concatenate(keys)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    errors = golay_errors()
    for batch in batches:
        prints = batch.column(0).to_numpy()
        row, key = golay_keys(prints, errors)
        yield pa.record_batch([pa.array(key), pa.array(prints[row])], names=["key", "print"])


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect every two of the distinct fingerprints ``print`` with at most two differing bits."""
    keys = stored(prints.mapInArrow(_keys, "key bigint, print bigint"), "golay-keys")
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "golay-buckets")
    members = keys.join(broadcast_if_small(shared), "key")

    small = members.filter(F.col("n") <= PAIRED_BUCKET)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = small.select("key", F.col("print").alias("a")).join(small.select("key", F.col("print").alias("b")), "key").filter("a < b").filter(near)

    # Two fingerprints within two bits are both within one bit of a third value. Each value has
    # at most 65 such neighbours, and linking them to their smallest one keeps them connected.
    crowded = members.filter(F.col("n") > PAIRED_BUCKET).select("print").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(64)])
    around = crowded.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
    hubs = around.groupBy("middle").agg(F.min("print").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    stars = around.join(hubs, "middle").filter("print != hub").select(F.col("hub").alias("a"), F.col("print").alias("b"))
    return pairs.select("a", "b").unionByName(stars).distinct()


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, hash, print, component_id`` of every row; ``hash`` tells texts of one id apart."""
    text = text_of(docs)
    source = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("hash"), text.cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                prints = pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64())
                yield pa.record_batch([part.column("doc_id"), part.column("hash"), prints], names=["doc_id", "hash", "print"])

    prints = stored(source.mapInArrow(run, "doc_id bigint, hash bigint, print bigint"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = stored(connected_components(close_pairs(distinct.select("print"))), "components").withColumnRenamed("node", "print")
    linked = distinct.join(broadcast_if_small(roots), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = stored(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    groups = stored(linked.join(broadcast_if_small(smallest), "root").select("print", "root", "component_id"), "groups")
    return prints.join(broadcast_if_small(groups), "print")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``doc_id, fingerprint, component_id``.

    The fingerprint (16 hexadecimal digits) is the majority vote of the hashes
    of all word shingles, repeats included; shorter texts are one shingle, and
    null or empty texts have fingerprint zero, which links like any other.
    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    two differing bits; null ids count only where a group has no other.
    Repeated rows are kept, and other columns are ignored.
    """
    return _grouped(docs, shingle_words).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows without an id come last in their group, and rows of one id are ordered
    by a hash of their text.  All columns stay as they are.
    """
    grouped = stored(_grouped(docs, shingle_words).select("root", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "hash"), "grouped-rows")
    first = grouped.groupBy("root").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    crowd = grouped.join(broadcast_if_small(stored(first, "group-heads")), "root")
    # Only rows that carry their group's smallest id can stay; among several of them the smallest hash does.
    heads = crowd.filter("id = first_id").groupBy("root", "id").agg(F.min("hash").alias("hash"), F.count("*").alias("rows"))
    others = crowd.select("id", "hash").distinct().join(heads.select("id", "hash"), ["id", "hash"], "left_anti")
    gone = broadcast_if_small(stored(others, "dropped-rows"))
    repeated = broadcast_if_small(stored(heads.filter("rows > 1").select("id", "hash"), "repeated-rows"))

    key = ["id", "hash"]
    keyed = docs.select(F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_of(docs)).alias("hash"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    rest = keyed.join(gone, key, "left_anti")
    once = rest.join(repeated, key, "left_semi").dropDuplicates(key)
    return rest.join(repeated, key, "left_anti").unionByName(once).select("row.*")
