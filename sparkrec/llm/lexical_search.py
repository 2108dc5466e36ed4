"""Exact ranked search by term weights with two trees.

Queries and documents each form a hierarchy whose nodes hold, for every term,
the highest value below them.  The inner product of two nodes' maxima bounds
every score between them, so where it stays under the weakest of the queries'
current k-th scores, the whole batch of pairs is skipped without losing a
result.  Every task searches its own documents and hands on its best few per
query, which a last ranking merges.

Scores are whole numbers below 2**53, which double-precision products add up
exactly; a query may have about 300,000 words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import text_groups
from sparkrec.llm.common import NO_ID, text_of
from sparkrec.llm.license_scan import words_of
from sparkrec.operators.common import stored, top_k_per_group

#: Queries of about so many rows and bytes are searched in one pass over the documents.
PASS_QUERIES, PASS_BYTES = 512, 4_000_000
#: Children per node, on the level of single queries and documents as well as above.
FAN_OUT = 16
#: Cells of the document table that a task searches at once.
TABLE_CELLS = 8_000_000
VECTOR_SCHEMA = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def _similar_first(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int, n_terms: int) -> np.ndarray:
    """An order of sparse rows in which similar ones are near each other: by the signs of random projections."""
    random = np.random.default_rng(0).standard_normal((n_terms, 12))
    sides = np.stack([np.bincount(rows, values * random[terms, d], n_rows) > 0 for d in range(random.shape[1])])
    return np.lexsort(sides)


def _maxima(levels: list[np.ndarray]) -> list[np.ndarray]:
    """``levels`` from the root down, extended from single rows up to one node that holds the maxima of all."""
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FAN_OUT)))
    return levels


class QueryTree:
    """Weighted terms of a bounded number of queries, similar ones side by side."""

    def __init__(self, ids: list[int], texts: list[bytes]) -> None:
        counted = [np.unique(np.array(words_of(text), object), return_counts=True) for text in texts]
        self.codes = {word: code for code, word in enumerate(dict.fromkeys(w for words, _ in counted for w in words))}
        self.rows = np.repeat(np.arange(len(ids)), [len(words) for words, _ in counted])
        self.terms = np.array([self.codes[w] for words, _ in counted for w in words], np.int64)
        self.values = np.concatenate([counts for _, counts in counted]).astype(float)
        self.ids = np.array(ids, np.int64)

    def weigh(self, n_documents: int, holding: dict[int, int]) -> None:
        """Give every term its weight by the number of documents that hold it, and sort the queries."""
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding.get(term, 0) + 1))) for term in range(len(self.codes))], float)
        self.values *= weights[self.terms]
        order = _similar_first(self.rows, self.terms, self.values, len(self.ids), len(self.codes))
        self.ids, self.rows = self.ids[order], np.argsort(order)[self.rows]

    def table(self, terms: np.ndarray) -> np.ndarray:
        """Values of the ascending ``terms`` for every query."""
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        held = terms[at] == self.terms
        return np.bincount(self.rows[held] * len(terms) + at[held], self.values[held], len(self.ids) * len(terms)).reshape(len(self.ids), len(terms))


class BestLists:
    """The ``k`` best documents so far of each query, highest score first, then smallest id."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores, self.ids = np.zeros((queries, k)), np.full((queries, k), NO_ID, np.int64)
        self.k = k

    def weakest(self) -> np.ndarray:
        return np.maximum(self.scores[:, -1], 1)  # a document without a common term is never listed

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        hit = (scores >= self.weakest()[queries, None]).any(axis=1)
        queries, scores = queries[hit], scores[hit]
        all_scores = np.hstack([self.scores[queries], scores])
        all_ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :self.k]
        self.scores[queries], self.ids[queries] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)


def search_documents(tree: QueryTree, best: BestLists, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
    """Merge the best of some documents, given as sparse rows, into ``best``."""
    if not len(terms):
        return
    order = _similar_first(rows, terms, values, len(ids), len(tree.codes))
    ids, rows = ids[order], np.argsort(order)[rows]
    held, columns = np.unique(terms, return_inverse=True)
    table = np.zeros((len(ids), len(held)))
    table[rows, columns] = values
    queries = tree.table(held)
    query_levels, doc_levels = _maxima([queries]), _maxima([table])

    # Both trees are descended together; the shorter one waits at its root.
    steps = max(len(query_levels), len(doc_levels)) - 1
    near = lambda levels, step: max(0, len(levels) - 1 - step)
    weakest = best.weakest()
    alive = np.ones((1, 1), bool)
    for step in range(steps, 0, -1):
        q, d = near(query_levels, step), near(doc_levels, step)
        # The last level of nodes holds groups of single rows.
        under = np.minimum.reduceat(weakest, np.arange(0, len(weakest), FAN_OUT ** (len(query_levels) - 1 - q)))
        alive = alive & (query_levels[q] @ doc_levels[d].T >= under[:, None])
        if step == 1:
            break
        if near(query_levels, step - 1) > q:
            alive = np.repeat(alive, FAN_OUT, axis=0)[:len(query_levels[q + 1])]
        if near(doc_levels, step - 1) > d:
            alive = np.repeat(alive, FAN_OUT, axis=1)[:, :len(doc_levels[d + 1])]
    group = lambda at, size: np.arange(at * FAN_OUT, min(size, (at + 1) * FAN_OUT))
    for node in np.flatnonzero(alive.any(axis=0)):
        docs = group(node, len(ids)) if len(doc_levels) > 1 else np.arange(len(ids))
        asked = np.flatnonzero(np.repeat(alive[:, node], FAN_OUT)[:len(queries)])
        bound = queries[asked] @ table[docs].max(axis=0)  # single queries against the node, with what is known by now
        asked = asked[bound >= best.weakest()[asked]]
        if len(asked):
            best.add(asked, queries[asked] @ table[docs].T, ids[docs])


def _vectors(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term; ``terms`` are those that some query holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                words = [words_of(text) for text in texts]
                sizes = np.array([len(w) for w in words], np.int64)
                found = np.fromiter((code for w in words for code in map(codes.get, w, repeat(-1))), np.int64, int(sizes.sum()))
                owner = np.repeat(np.arange(len(texts)), sizes)[found >= 0]
                cells, counts = np.unique(owner * len(codes) + found[found >= 0], return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(texts) + 1) * len(codes))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())) for flat in (cells % max(1, len(codes)), counts)]
                yield pa.record_batch([part.column("doc_id"), pa.array(sizes), *lists], names=["doc_id", "n", "terms", "counts"])

    source = docs.select(F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)).alias("doc_id"), text_of(docs).cast("binary").alias("text"))
    return source.mapInArrow(run, VECTOR_SCHEMA).filter("n > 0")


def _searched(docs: DataFrame, tree: QueryTree, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of every task for the queries of one pass."""
    vectors = stored(_vectors(docs, tree.codes), "term-vectors")
    n_documents, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # No more rows than the queries have distinct terms.
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    tree.weigh(n_documents, {row["term"]: row["count"] for row in holding})
    sent = docs.sparkSession.sparkContext.broadcast(tree)  # bounded by PASS_QUERIES and PASS_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = sent.value
        best = BestLists(len(tree.ids), k)
        for batch in batches:
            ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            terms, counts = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), sizes)
            length = 100 - 25 + 25 * n * n_documents // n_terms
            values = 1_000_000_000 * counts // (1000 * counts + 12 * length[owner])
            # A table has at most as many columns as its documents have terms, or as the queries have.
            step = max(FAN_OUT, TABLE_CELLS // max(1, len(tree.codes)))
            for at in range(0, len(ids), step):
                a, b = np.searchsorted(owner, (at, at + step))
                search_documents(tree, best, ids[at:at + step], owner[a:b] - at, terms[a:b], values[a:b].astype(float))
        query, place = np.nonzero(best.scores > 0)
        yield pa.record_batch([pa.array(tree.ids[query]), pa.array(best.ids[query, place]), pa.array(best.scores[query, place].astype(np.int64))], names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for the text of every item.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z in
    lower case.  Rare terms weigh more, and repeats within long documents count
    less.  Equal scores are ordered by ``doc_id``, missing ones last.
    Documents without a term of the item are not listed, so items with null or
    empty texts have no rows.  Items need distinct ids; those repeated in full
    count once, and items without an id are left out.  Repeated documents are
    listed one by one.  Other columns are ignored.
    """
    asked = stored(items.select(F.col("item_id").cast("bigint").alias("item_id"), text_of(items).cast("binary").alias("text"))
                   .filter(F.col("item_id").isNotNull() & (F.length("text") > 0)).distinct(), "items")
    rows, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(-(-rows // PASS_QUERIES), -(-size // PASS_BYTES))
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for number in range(passes):
        batch = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id").collect()
        if batch:
            tree = QueryTree([row["item_id"] for row in batch], [bytes(row["text"]) for row in batch])
            found = found.unionByName(stored(_searched(docs, tree, k), "best-documents"))
    ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
