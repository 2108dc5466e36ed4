"""Fuzzy title matching by Ratcliff-Obershelp ratio, as a join of queries with blocks of titles.

ratio(a, b) = 2M / (len(a) + len(b)), M the characters of the matching
blocks (longest common substring, earliest in a then in b, recursively on
both sides).

A task holds one block of titles and reads queries one after the other, so no
shuffle holds query-title pairs.  The matching blocks form a common
subsequence, hence M is at most the length of the longest one, which is
computed for the whole block at once.  The exact ratio, as ``difflib`` defines
it without junk heuristic, is taken in the order of that bound and ends where
no title can still enter the query's best list.  Only these lists leave a task.
"""

from __future__ import annotations

import difflib
import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, python_parallelism, stored, top_k_per_group

CUTOFF = 0.6
MAX_SUGGESTIONS = 5
HELD_TITLES = 16_384
WORD_BITS = 64


def ratio(candidate: str, query: str) -> float:
    """Matching-block ratio with the candidate as the first sequence, no junk heuristic."""
    return difflib.SequenceMatcher(None, candidate, query, autojunk=False).ratio()


class TitleBlock:
    """Titles from the longest to the shortest, stored by character position."""

    def __init__(self, titles: list[str]):
        self.titles = sorted(titles, key=len, reverse=True)
        self.lengths = np.array([len(t) for t in self.titles], np.int64)
        points = np.frombuffer("".join(self.titles).encode("utf-32-le"), np.uint32)
        alphabet, codes = np.unique(points, return_inverse=True)
        self.code_of = {chr(point): code for code, point in enumerate(alphabet)}
        starts = np.cumsum(self.lengths) - self.lengths
        # Titles longer than a position come first, so each column is a prefix of the block.
        reach = np.searchsorted(-self.lengths, -np.arange(self.lengths.max(initial=0)))
        self.columns = [codes[starts[:n] + at] for at, n in enumerate(reach)]

    def common_lengths(self, query: str, low: int, high: int) -> np.ndarray:
        """Length of the longest common subsequence of ``query`` and each title from ``low`` to before ``high``.

        One bit per query character in 64-bit words; sums carry from word to word.
        """
        masks = np.zeros((math.ceil(len(query) / WORD_BITS), len(self.code_of)), np.uint64)
        for at, char in enumerate(query):
            if char in self.code_of:
                masks[at // WORD_BITS, self.code_of[char]] |= np.uint64(1 << at % WORD_BITS)
        free = np.full((len(masks), high - low), np.iinfo(np.uint64).max, np.uint64)
        for column in self.columns:
            codes = column[low:high]
            if not len(codes):
                break
            carry = np.uint64(0)
            for mask, word in zip(masks, free[:, :len(codes)]):
                hit = word & mask[codes]
                partial = word + hit
                total = partial + carry
                carry = ((partial < word) | (total < partial)).astype(np.uint64)
                word[:] = total | (word ^ hit)
        unused = np.bitwise_count(free).sum(axis=0, dtype=np.int64)
        return len(masks) * WORD_BITS - unused

    def closest(self, query: str, n: int, cutoff: float) -> list[tuple[float, str]]:
        """The ``n`` best ``(ratio, title)`` at or above ``cutoff``; of equal ratios the larger titles."""
        sums = self.lengths + len(query)
        fitting = np.flatnonzero(2.0 * np.minimum(self.lengths, len(query)) / sums >= cutoff)
        if not len(fitting):
            return []
        low, high = fitting[0], fitting[-1] + 1
        bounds = 2.0 * self.common_lengths(query, low, high) / sums[low:high]
        matcher = difflib.SequenceMatcher(None, "", query, autojunk=False)
        best, bar = [], cutoff
        for at in np.argsort(-bounds):
            if bounds[at] < bar:
                break
            matcher.set_seq1(self.titles[low + at])
            found = matcher.ratio()
            if found >= bar:
                heapq.heappush(best, (found, self.titles[low + at]))
                if len(best) > n:
                    heapq.heappop(best)
                if len(best) == n:
                    bar = best[0][0]
        return best


def _closest_in_block(n: int, cutoff: float):
    """mapInPandas body over one block: its titles come first, then the queries."""

    def run(batches):
        titles, block = [], None
        for batch in batches:
            titles.extend(batch["key"][~batch["asks"]])
            queries = batch["key"][batch["asks"]]
            if len(queries) and block is None:
                block = TitleBlock(titles)
            rows = [(query, title, score) for query in queries for score, title in block.closest(query, n, cutoff)]
            yield pd.DataFrame(rows, columns=["query_key", "candidate_key", "ratio"])

    return run


def close_matches(queries: DataFrame, titles: DataFrame, n: int = MAX_SUGGESTIONS, cutoff: float = CUTOFF) -> DataFrame:
    """(query_key, rank, candidate_key, content_id, ratio): up to ``n`` candidates per query.

    ``queries`` has ``query_key``; ``titles`` has ``title_key``, each once, and
    ``content_id``.  Best ratio first; equal ratios put the larger candidate
    key first.  Null and empty keys match nothing.
    """
    asked = stored(queries.select(F.col("query_key").alias("key")).filter("key != ''").distinct(), "title-queries")
    listed = stored(titles.select(F.col("title_key").alias("key"), "content_id").filter("key != ''"), "listed-titles")
    n_blocks = max(1, math.ceil(listed.count() / HELD_TITLES))
    # Each block is held by as many tasks as keep the cluster busy.
    lanes = math.ceil(python_parallelism(asked) / n_blocks)
    hashed = F.xxhash64("key")
    first = F.pmod(hashed, F.lit(n_blocks)) * lanes
    held = listed.select(F.explode(F.sequence(first, first + (lanes - 1))).alias("task"), F.lit(False).alias("asks"), "key")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    asking = asked.select("key", blocks.alias("block")).select((F.col("block") * lanes + F.pmod(hashed, F.lit(lanes))).alias("task"), F.lit(True).alias("asks"), "key")
    met = held.unionByName(asking).repartitionById(n_blocks * lanes, F.col("task").cast("int")).sortWithinPartitions("asks")
    scored = met.mapInPandas(_closest_in_block(n, cutoff), "query_key string, candidate_key string, ratio double")
    ranked = top_k_per_group(scored, ["query_key"], [F.desc("ratio"), F.desc("candidate_key")], n)
    return ranked.join(broadcast_if_small(listed.withColumnRenamed("key", "candidate_key")), "candidate_key").select(
        "query_key", F.col("rank").cast("int").alias("rank"), "candidate_key", "content_id", "ratio"
    )


def brute_force_matches(query_keys: list[str], title_keys: dict[str, int], n: int = MAX_SUGGESTIONS, cutoff: float = CUTOFF):
    """Brute-force result over plain Python lists, for checking the blocked join."""
    out = []
    for qk in sorted(set(k for k in query_keys if k)):
        scored = [(ratio(c, qk), c) for c in title_keys if c]
        scored = [s for s in scored if s[0] >= cutoff]
        scored.sort(key=lambda s: s[1], reverse=True)
        scored.sort(key=lambda s: -s[0])
        for rank, (r, c) in enumerate(scored[:n], 1):
            out.append((qk, rank, c, title_keys[c], r))
    return out
