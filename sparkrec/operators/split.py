"""Exact-size train/test splits that do not depend on partitioning.

Both splits are "the first P rows of a total order": a seeded hash of the row
values (random split) or time then ids (temporal split).  The cut is found
with ``ranking.ordered_cut``; each row then decides its part from its own key,
so the split is one projection over the data plus the regenerated copies of
the single key that straddles the cut.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .prepare import PREPARED_RATINGS_SQL
from .common import stored
from .ranking import split_at

ROW_COLS = ["user_id", "movie_id", "rating", "rated_at"]


EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _timed(rows: DataFrame) -> DataFrame:
    """``rated_at`` as microseconds since 1970, which no session time zone can shift on its way through a literal."""
    return rows.withColumn("rated_at", F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, rated_at)"))


def _dated(rows: DataFrame) -> DataFrame:
    """``rated_at`` as a time again."""
    return rows.withColumn("rated_at", F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, cast(rated_at as decimal(24, 0)) / 1000000)"))


def _exact(n: int, share: float) -> Fraction:
    return Fraction(str(share)) * n


def random_split(prepared: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows with ``part``: exactly ceil(n * test_share) 'test' rows chosen by a seeded hash."""
    rows = stored(prepared.select(*ROW_COLS), "prepared")
    n = rows.count()
    n_test = math.ceil(_exact(n, test_share))
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *ROW_COLS))
    out = split_at(_timed(keyed), ["_h"] + ROW_COLS, n_test, "test", "train")
    return _dated(out).select(*ROW_COLS, "part")


def temporal_split(prepared: DataFrame, test_ratio: float = 0.2) -> DataFrame:
    """Rows with ``part``: the first floor(n * (1 - test_ratio)) by (rated_at, user, film, rating) train."""
    rows = stored(prepared.select(*ROW_COLS), "prepared")
    n = rows.count()
    n_train = math.floor(_exact(n, 1) - _exact(n, test_ratio))
    order = ["rated_at", "user_id", "movie_id", "rating"]
    out = split_at(_timed(rows), order, n_train, "train", "test")
    return _dated(out).select(*ROW_COLS, "part")


def fold_column(df: DataFrame, n_folds: int = 3, seed: int = 42, cols: list[str] | None = None) -> DataFrame:
    """Adds ``fold`` in 0..n_folds-1 from a seeded hash of the row values."""
    cols = cols or ROW_COLS
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(n_folds)).cast("int"))


# Temporal split in SQL; {prepared} is the prepared-ratings statement.
TEMPORAL_SPLIT_SQL = """
WITH p AS ({prepared}), n AS (SELECT count(*) AS n FROM p),
r AS (SELECT p.*, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS pos FROM p)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN pos <= (n.n * 4) // 5 THEN 'train' ELSE 'test' END AS part
FROM r, n
"""

TEMPORAL_SPLIT_SQL = TEMPORAL_SPLIT_SQL.format(prepared=PREPARED_RATINGS_SQL)
