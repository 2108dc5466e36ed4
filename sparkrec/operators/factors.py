"""Biased matrix factorisation: prediction = clip(mu + b_u + b_i + p_u . q_i, 0.5, 5).

Fitting is done in two stages that Spark distributes well:

1. Biases by a fixed number of alternating passes,
   b_i = sum(r - mu - b_u) / (n_i (1 + reg)), then
   b_u = sum(r - mu - b_i) / (n_u (1 + reg)).  Each pass joins the ratings to
   the current bias table (broadcast when its estimated size is small, else a
   shuffle join that AQE splits for hot keys) and aggregates with map-side
   combine.  Bias tables are checkpointed each pass so lineage stays flat.
2. Latent factors by alternating least squares on the bias residuals (see
   ``least_squares``).  A trial fit on a seeded nine tenths of the training
   rows picks a shrink factor for the latent term on the last tenth (0 recovers
   the bias-only model), so the factors never make validation error worse than
   biases alone.

An unseen user or film contributes neither its bias nor the dot product.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, stored
from .least_squares import alternate
from .ranking import dense_index

RATING_MIN, RATING_MAX = 0.5, 5.0
N_FACTORS, ITERATIONS, REG = 150, 30, 0.02
BIAS_PASSES = 10
SHRINK_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


@dataclass
class FactorModel:
    """mu plus per-user and per-film tables (id, bias, n_ratings, factors)."""

    mu: float
    users: DataFrame  # user_id, bias, n_ratings, factors (array<double> or null)
    items: DataFrame  # movie_id, bias, n_ratings, factors

    def scaled(self, latent: float) -> FactorModel:
        """The model with its latent term multiplied by ``latent``."""
        if latent == 1.0:
            return self
        factors = F.transform("factors", lambda x: x * F.lit(latent))
        return FactorModel(self.mu, self.users, self.items.withColumn("factors", factors))

    def rows(self) -> DataFrame:
        """The model as (entity, id, bias, factors) rows; 'global' carries mu."""
        spark = self.users.sparkSession
        glob = spark.createDataFrame([("global", None, float(self.mu), [])], "entity string, id bigint, bias double, factors array<double>")
        empty = F.array().cast("array<double>")
        u = self.users.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "bias", F.coalesce("factors", empty).alias("factors"))
        i = self.items.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"), "bias", F.coalesce("factors", empty).alias("factors"))
        return glob.unionByName(u).unionByName(i)

    def bias_rows(self, n_total: int) -> DataFrame:
        """(entity, id, bias, n_ratings) rows; 'global' carries mu and all rows."""
        spark = self.users.sparkSession
        glob = spark.createDataFrame([("global", None, float(self.mu), int(n_total))], "entity string, id bigint, bias double, n_ratings bigint")
        u = self.users.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "bias", "n_ratings")
        i = self.items.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"), "bias", "n_ratings")
        return glob.unionByName(u).unionByName(i)

    def write(self, path: str) -> None:
        self.rows().write.mode("overwrite").parquet(f"{path}/model")
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.items.write.mode("overwrite").parquet(f"{path}/items")

    @classmethod
    def read(cls, spark, path: str) -> "FactorModel":
        rows = spark.read.parquet(f"{path}/model")
        mu = rows.filter(F.col("entity") == "global").first()["bias"]
        return cls(mu, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


CHECKPOINT_EVERY = 5


def fit_biases(train: DataFrame, reg: float = REG, passes: int = BIAS_PASSES) -> FactorModel:
    """Global mean and alternating user and film biases (no factors).

    Passes are chained lazily and run as one job per ``CHECKPOINT_EVERY``
    passes; at each cut the user biases are written to the shared scratch
    folder, which bounds the lineage a lost executor replays.
    """
    t = stored(train.select("user_id", "movie_id", "rating"), "train")
    mu_row = t.agg(F.avg("rating").alias("mu")).first()
    mu = float(mu_row["mu"]) if mu_row and mu_row["mu"] is not None else 0.0
    users = t.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings")).withColumn("bias", F.lit(0.0))
    items = None
    shrink = 1.0 + reg
    for p in range(passes):
        ub = broadcast_if_small(users.select("user_id", F.col("bias").alias("b_u")))
        items = t.join(ub, "user_id").groupBy("movie_id").agg(
            (F.sum(F.col("rating") - F.lit(mu) - F.col("b_u")) / (F.count(F.lit(1)) * F.lit(shrink))).alias("bias"),
            F.count(F.lit(1)).alias("n_ratings"),
        )
        if p == passes - 1:
            items = stored(items, "film-biases")
        ib = broadcast_if_small(items.select("movie_id", F.col("bias").alias("b_i")))
        users = t.join(ib, "movie_id").groupBy("user_id").agg(
            (F.sum(F.col("rating") - F.lit(mu) - F.col("b_i")) / (F.count(F.lit(1)) * F.lit(shrink))).alias("bias"),
            F.count(F.lit(1)).alias("n_ratings"),
        )
        if (p + 1) % CHECKPOINT_EVERY == 0 or p == passes - 1:
            users = stored(users, "user-biases")
    if items is None:
        items = t.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings")).withColumn("bias", F.lit(0.0))
    none = F.lit(None).cast("array<double>")
    return FactorModel(
        mu,
        users.select("user_id", "bias", "n_ratings", none.alias("factors")),
        items.select("movie_id", "bias", "n_ratings", none.alias("factors")),
    )


def predict(pairs: DataFrame, model: FactorModel, out: str = "prediction") -> DataFrame:
    """Adds the clipped prediction; unseen ids drop their bias and the dot product."""
    u = model.users.select("user_id", F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    i = model.items.select("movie_id", F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    joined = pairs.join(u, "user_id", "left").join(broadcast_if_small(i), "movie_id", "left")
    latent = F.when(F.col("_pu").isNotNull() & F.col("_qi").isNotNull(), dot(F.col("_pu"), F.col("_qi"))).otherwise(F.lit(0.0))
    raw = F.lit(model.mu) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0)) + latent
    clipped = F.least(F.greatest(raw, F.lit(RATING_MIN)), F.lit(RATING_MAX))
    return joined.withColumn(out, clipped).drop("_bu", "_pu", "_bi", "_qi")


@dataclass
class Residuals:
    """Training rows prepared for the latent stage: dense ids and bias residuals."""

    base: FactorModel
    user_ids: DataFrame
    item_ids: DataFrame
    rows: DataFrame  # u, i, _res


def residuals(train: DataFrame, reg: float = REG, bias_passes: int = BIAS_PASSES,
              base: FactorModel | None = None) -> Residuals:
    """Biases, id dictionaries and residuals of the training rows (stored for reuse)."""
    base = base or fit_biases(train, reg=reg, passes=bias_passes)
    t = train.select("user_id", "movie_id", "rating")
    user_ids = stored(dense_index(t, "user_id", "u"), "user-ids")
    item_ids = stored(dense_index(t, "movie_id", "i"), "film-ids")
    ub = base.users.select("user_id", F.col("bias").alias("_bu"))
    ib = base.items.select("movie_id", F.col("bias").alias("_bi"))
    resid = t.join(ub, "user_id").join(broadcast_if_small(ib), "movie_id").withColumn(
        "_res", F.col("rating") - F.lit(base.mu) - F.col("_bu") - F.col("_bi")
    )
    resid = resid.join(user_ids, "user_id").join(broadcast_if_small(item_ids), "movie_id")
    return Residuals(base, user_ids, item_ids, stored(resid.select("u", "i", "_res"), "residuals"))


def fit_factor_model(
    train: DataFrame, n_factors: int = N_FACTORS, iterations: int = ITERATIONS, reg: float = REG,
    seed: int = 42, bias_passes: int = BIAS_PASSES, base: FactorModel | None = None, prepared: Residuals | None = None, shrink: float | None = None,
    blocks: int | None = None,
) -> FactorModel:
    """Biases and ALS factors of their residuals, both fitted on all training rows.

    The latent term is scaled by ``shrink``.  Without one, a trial model fitted
    on nine tenths of the rows picks it on the last tenth, which neither the
    trial's biases nor its factors have seen.  ``base`` may pass a bias model of
    the same rows and reg, ``prepared`` their residuals (grid search reuses them).
    """
    if shrink is None:
        rows = train.select("user_id", "movie_id", "rating")
        held = F.pmod(F.xxhash64(F.lit(seed), "user_id", "movie_id", "rating"), F.lit(10)) == 0
        trial = lambda: fit_factor_model(rows.filter(~held), n_factors, iterations, reg, seed, bias_passes, shrink=1.0, blocks=blocks)
        # Neither fit needs the other, and their many short stages leave cores idle.
        with ThreadPoolExecutor(1) as pool:
            scale = pool.submit(lambda: _choose_shrink(rows.filter(held), trial()))
            model = fit_factor_model(train, n_factors, iterations, reg, seed, bias_passes, base, prepared, shrink=1.0, blocks=blocks)
            return model.scaled(scale.result())
    prep = prepared or residuals(train, reg, bias_passes, base)
    return fit_stages(prep, n_factors, [iterations], reg, seed, blocks)[iterations].scaled(shrink)


def fit_stages(prep: Residuals, n_factors: int, iterations: list[int], reg: float, seed: int = 42, blocks: int | None = None) -> dict[int, FactorModel]:
    """The unshrunk model after each of the numbers of ``iterations``, all from one fit."""
    models = {}
    for n, (uf, itf) in alternate(prep.rows, n_factors, iterations, reg, seed, blocks).items():
        users = prep.base.users.drop("factors").join(prep.user_ids, "user_id").join(uf.withColumnRenamed("id", "u"), "u")
        items = prep.base.items.drop("factors").join(prep.item_ids, "movie_id").join(itf.withColumnRenamed("id", "i"), "i")
        models[n] = FactorModel(
            prep.base.mu,
            stored(users.select("user_id", "bias", "n_ratings", "factors"), "user-factors"),
            stored(items.select("movie_id", "bias", "n_ratings", "factors"), "film-factors"),
        )
    return models


def _choose_shrink(held: DataFrame, trial: FactorModel) -> float:
    """The scale of the latent term with the least squared error on ``held``, or 0.

    A scale counts only if it beats the biases by more than twice the standard
    error of the difference, which little data seldom shows by chance.
    """
    u = trial.users.select("user_id", F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    i = trial.items.select("movie_id", F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    j = held.join(u, "user_id", "left").join(broadcast_if_small(i), "movie_id", "left")
    latent = F.when(F.col("_pu").isNotNull() & F.col("_qi").isNotNull(), dot(F.col("_pu"), F.col("_qi"))).otherwise(0.0)
    base = F.lit(trial.mu) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0))
    error = lambda scale: (F.least(F.greatest(base + F.lit(scale) * F.col("_latent"), F.lit(RATING_MIN)), F.lit(RATING_MAX)) - F.col("rating")) ** 2
    gains = {scale: error(0.0) - error(scale) for scale in SHRINK_GRID if scale}
    row = j.withColumn("_latent", latent).agg(F.count("*").alias("n"), *[
        f(gain).alias(f"{name}{scale}") for scale, gain in gains.items() for name, f in (("mean", F.avg), ("spread", F.stddev))]).first()
    sure = [(row[f"mean{s}"], s) for s in gains if row["n"] > 1 and row[f"mean{s}"] > 2 * row[f"spread{s}"] / math.sqrt(row["n"])]
    return float(max(sure)[1]) if sure else 0.0


def id_dictionary(df: DataFrame, col: str) -> DataFrame:
    """(id, idx): distinct ids numbered from 0 in ascending order."""
    return dense_index(df, col, "idx").withColumnRenamed(col, "id")


def bias_model_sql(train_sql: str, reg: float = REG, passes: int = BIAS_PASSES) -> str:
    """The alternating bias passes written out as one SQL statement (DuckDB dialect)."""
    shrink = repr(1.0 + reg)
    ctes = [
        f"t AS ({train_sql})",
        "mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM t)",
        "u0 AS (SELECT user_id, 0.0::DOUBLE AS b FROM t GROUP BY user_id)",
    ]
    for p in range(1, passes + 1):
        ctes.append(
            f"i{p} AS (SELECT t.movie_id, sum(t.rating - mu.mu - u.b) / (count(*) * {shrink}) AS b, count(*) AS n "
            f"FROM t JOIN u{p - 1} u ON t.user_id = u.user_id CROSS JOIN mu GROUP BY t.movie_id)"
        )
        ctes.append(
            f"u{p} AS (SELECT t.user_id, sum(t.rating - mu.mu - i.b) / (count(*) * {shrink}) AS b, count(*) AS n "
            f"FROM t JOIN i{p} i ON t.movie_id = i.movie_id CROSS JOIN mu GROUP BY t.user_id)"
        )
    body = (
        "SELECT 'global' AS entity, CAST(NULL AS BIGINT) AS id, mu AS bias, n AS n_ratings FROM mu "
        f"UNION ALL SELECT 'user', user_id, b, n FROM u{passes} UNION ALL SELECT 'movie', movie_id, b, n FROM i{passes}"
    )
    return "WITH " + ",\n".join(ctes) + "\n" + body


def scored_pairs_sql(model_sql: str, test_sql: str) -> str:
    """Clipped bias-model predictions of test rows, in SQL."""
    return f"""
WITH model AS ({model_sql}), test AS ({test_sql}),
g AS (SELECT bias AS mu FROM model WHERE entity = 'global'),
u AS (SELECT id, bias FROM model WHERE entity = 'user'),
i AS (SELECT id, bias FROM model WHERE entity = 'movie')
SELECT test.user_id, test.movie_id, test.rating,
       least(greatest(g.mu + coalesce(u.bias, 0) + coalesce(i.bias, 0), 0.5), 5.0) AS prediction
FROM test CROSS JOIN g LEFT JOIN u ON test.user_id = u.id LEFT JOIN i ON test.movie_id = i.id
"""


def _temporal_part_sql(part: str) -> str:
    from .split import TEMPORAL_SPLIT_SQL

    return f"SELECT user_id, movie_id, rating, rated_at FROM ({TEMPORAL_SPLIT_SQL}) WHERE part = '{part}'"


BIAS_ONLY_MODEL_SQL = bias_model_sql(_temporal_part_sql("train"))
SCORE_PAIRS_SQL = scored_pairs_sql(BIAS_ONLY_MODEL_SQL, _temporal_part_sql("test"))
