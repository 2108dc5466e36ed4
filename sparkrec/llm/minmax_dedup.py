"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Min-max hashing keeps both ends of every random order of a document's shingle
hashes: the smallest and the largest value each agree between two sets with a
chance equal to their similarity, so one hash evaluation gives two signature
values.  Bands of the signature give candidate pairs, and every link is
confirmed on the full sets.

Equal sets are one node.  Within a band's bucket, nodes first meet one hub of
the bucket, which makes most groups of near copies one component.  Nodes that
share a bucket with another component then look for partners by their rarest
shingles, so that no bucket is ever expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import TABLE_CHUNKS, text_groups
from sparkrec.llm.common import NO_ID, text_of
from sparkrec.llm.components import connected_components
from sparkrec.operators.common import broadcast_if_small, stored

SHINGLE_WORDS = 2
LEAST_PERCENT = 80
#: A band holds both ends of three orders. At a similarity of 0.8 two sets miss all bands with a chance under one in ten million.
BANDS, BAND_ORDERS = 56, 3
HUB_ROUNDS = 1
#: Shingles hashed at once, which bounds the memory for very long texts.
HASH_ROWS = 16_384
SEED = 42
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio spreads neighbouring numbers


def _mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of each 64-bit value spread over the whole value."""
    for shift in (32, 29):
        values = (values ^ values >> np.uint64(shift)) * ODD
    return values ^ values >> np.uint64(32)


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word, SEED)
        return found


def shingle_set(text: bytes, known: WordHashes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending 64-bit hashes of a text's distinct word shingles; shorter texts are one shingle, texts without words none."""
    words = text.lower().split()
    if len(known) > TABLE_CHUNKS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    span = min(shingle_words, len(words))
    rolled = np.full(max(0, len(words) - span + 1) if span else 0, span, np.uint64)
    for at in range(span):
        rolled = _mixed(rolled + hashes[at:at + len(rolled)])
    return np.unique(rolled)


def band_keys(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One key per band from the smallest and largest value of the shingles in every order."""
    low, high = np.full(len(orders), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(orders), np.uint64)
    for at in range(0, len(shingles), HASH_ROWS):
        values = (shingles[at:at + HASH_ROWS] ^ orders[:, :1]) * orders[:, 1:]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    ends = np.hstack([low.reshape(BANDS, -1), high.reshape(BANDS, -1)])
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in ends.T:
        keys = _mixed(keys + column)
    return keys.view(np.int64)


def _orders() -> np.ndarray:
    """Random pairs (mask, odd factor), each of which puts all 64-bit values in another order."""
    drawn = np.random.default_rng(SEED).integers(0, 1 << 63, (BANDS * BAND_ORDERS, 2), np.uint64)
    return drawn * np.uint64(2) + np.uint64(1)


def _signatures(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, orders = WordHashes(), _orders()
        for batch in batches:
            for part, texts in text_groups(batch):
                sets = [shingle_set(text, known, shingle_words) for text in texts]
                digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
                keys = pa.array([band_keys(s, orders) if len(s) else None for s in sets], pa.list_(pa.int64()))
                yield pa.record_batch([part.column("doc_id"), part.column("hash"), pa.array([len(s) for s in sets], pa.int64()), digests, keys],
                                      names=["doc_id", "hash", "n_shingles", "digest", "keys"])

    return run


def _sets(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part, texts in text_groups(batch):
                sets = pa.array([shingle_set(text, known, shingle_words).view(np.int64) for text in texts], pa.list_(pa.int64()))
                yield pa.record_batch([part.column("node"), sets], names=["node", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    met = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
    both = F.size(F.array_intersect("one", "two"))
    return met.filter(both * 100 >= (F.size("one") + F.size("two") - both) * least_percent).select("a", "b")


def _hub_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Every member of a band's bucket with one hub of the bucket, where the two are of different components."""
    hub = F.min_by(F.struct("node", "size", "root"), F.xxhash64(F.lit(turn), "node")).alias("hub")
    mixed = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), hub).filter("low < high")
    met = members.join(broadcast_if_small(stored(mixed.select("key", "hub"), "mixed-bands")), "key")
    return met.select("node", "size", "root", F.col("hub.node").alias("other"), F.col("hub.size").alias("other_size"), F.col("hub.root").alias("other_root")).filter("root != other_root")


def _rare_pairs(nodes: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """All pairs of nodes of different components that can still be similar enough.

    With the rarest shingles first, two sets cannot reach the wanted overlap
    unless enough of both is left from their first common shingle on.  Copies
    that differ from their group in many places begin with shingles of their
    own and meet nobody.
    """
    each = nodes.join(sets, "node").select("node", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = stored(each.groupBy("shingle").agg(F.count("*").alias("n")), "shingle-counts")
    ordered = each.join(broadcast_if_small(spread), "shingle").groupBy("node", "root", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
    first = F.slice("ordered", 1, F.floor(F.col("size") * (100 - least_percent) / 100).cast("int") + 1)
    starts = ordered.select("node", "root", "size", F.posexplode(first).alias("at", "s")).filter("s.n > 1")
    starts = stored(starts.select("node", "root", "size", F.col("s.shingle").alias("shingle"), (F.col("size") - F.col("at")).alias("left")), "rarest-shingles")
    # Of two components one is not the largest at a shingle, so its nodes alone need to look for partners.
    parts = starts.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = parts.groupBy("shingle").agg(F.max_by("root", "n").alias("largest"), F.count("*").alias("parts")).filter("parts > 1").select("shingle", "largest")
    asking = starts.join(broadcast_if_small(stored(largest, "shared-shingles")), "shingle").filter("root != largest")
    others = starts.select("shingle", *[F.col(c).alias("other" if c == "node" else f"other_{c}") for c in ("node", "root", "size", "left")])
    reachable = F.least("left", "other_left") * (100 + least_percent) >= (F.col("size") + F.col("other_size")) * least_percent
    on = (asking["shingle"] == others["shingle"]) & (F.col("root") != F.col("other_root")) & reachable
    return asking.join(others, on).select("node", "size", "other", "other_size")


def _linked(keys: DataFrame, sets: Callable[[DataFrame], DataFrame], least_percent: int) -> DataFrame | None:
    """``node, root`` of all linked nodes, or None without any candidate."""
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1").select("key")
    members = stored(keys.join(broadcast_if_small(stored(shared, "shared-bands")), "key"), "band-members")
    if members.isEmpty():
        return None
    shingles = sets(members.select("node").distinct())
    links, roots = [], None
    for turn in range(HUB_ROUNDS + 1):
        placed = members.withColumn("root", F.col("node"))
        if roots is not None:
            placed = members.join(broadcast_if_small(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
        if turn < HUB_ROUNDS:
            pairs = _hub_pairs(placed, turn)
        else:
            # Buckets within one component have nothing left to link.
            mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
            open_nodes = placed.join(broadcast_if_small(stored(mixed, "mixed-bands")), "key").select("node", "root").distinct()
            pairs = _rare_pairs(stored(open_nodes, "open-nodes"), shingles, least_percent)
        pairs = pairs.filter(F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * least_percent)
        pairs = pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"))
        links.append(stored(_confirmed(pairs, shingles, least_percent), "confirmed-links"))
        roots = stored(connected_components(reduce(DataFrame.unionByName, links)), "components")
    return roots


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Documents link when the intersection of their sets of distinct word
    shingles holds at least ``least_percent`` of the union.  A text with fewer
    words than a shingle is one shingle.  Null texts and texts without words
    have no shingles and are alone.  ``component_id`` is the smallest
    ``doc_id`` reachable over links (null where a group has none), and rows
    with that id are ``kept``.  Repeated rows stay; other columns are ignored.
    """
    text = text_of(docs)
    source = docs.select(F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("hash"), text.cast("binary").alias("text"))
    prints = stored(source.mapInArrow(_signatures(shingle_words), "doc_id bigint, hash bigint, n_shingles bigint, digest binary, keys array<bigint>"), "signatures")
    distinct = prints.filter("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "hash")).alias("first"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    keys = stored(nodes.select("node", "size", F.explode("keys").alias("key")), "band-keys")

    def sets(wanted: DataFrame) -> DataFrame:
        """Shingles of the wanted nodes, read again from one text of each."""
        first = nodes.select("node", "first.*").join(broadcast_if_small(stored(wanted, "candidates")), "node", "left_semi")
        texts = source.join(broadcast_if_small(stored(first, "candidate-rows")), ["doc_id", "hash"])
        return stored(texts.select("node", "text").mapInArrow(_sets(shingle_words), "node bigint, shingles array<bigint>").dropDuplicates(["node"]), "shingle-sets")

    roots = _linked(keys, sets, least_percent)
    placed = nodes.select("digest", "node", F.col("first.doc_id").alias("first_id"))
    if roots is None:
        groups = placed.select("digest", F.col("first_id").alias("component_id"))
    else:
        rooted = stored(placed.join(broadcast_if_small(roots), "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted-sets")
        smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
        groups = rooted.join(broadcast_if_small(smallest), "root").select("digest", "component_id")
    found = prints.select("doc_id", "n_shingles", "digest").join(broadcast_if_small(stored(groups, "groups")), "digest", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    known = lambda column: F.nullif(column, F.lit(NO_ID))
    return found.select(known(F.col("doc_id")).alias("doc_id"), "n_shingles", known(component).alias("component_id"), (F.col("doc_id") == component).alias("kept"))
