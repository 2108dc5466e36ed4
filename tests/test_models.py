"""Model quality on planted low-rank ratings and the resumable training job."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sparkrec.operators import evaluate, factors, split

T0 = dt.datetime(2020, 1, 1)


def _planted(spark, n_users=300, n_items=200, rank=3, share=0.3, seed=7):
    """Made-up ratings: a seeded rank-3 model with biases and small noise."""
    rng = np.random.default_rng(seed)
    P, Q = rng.normal(scale=0.8, size=(n_users, rank)), rng.normal(scale=0.8, size=(n_items, rank))
    bu, bi = rng.normal(scale=0.3, size=n_users), rng.normal(scale=0.3, size=n_items)
    rows = []
    for u in range(n_users):
        for i in range(n_items):
            if rng.random() < share:
                r = 3.2 + bu[u] + bi[i] + P[u] @ Q[i] + rng.normal(scale=0.2)
                rows.append((u, i, float(np.clip(np.round(r * 2) / 2, 0.5, 5.0)), T0 + dt.timedelta(seconds=u * n_items + i)))
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp_ntz")


def test_factors_beat_biases_on_planted_data(spark):
    df = _planted(spark)
    parts = split.random_split(df, 0.2, seed=42).persist()
    train = parts.filter("part = 'train'").drop("part")
    test = parts.filter("part = 'test'").drop("part")
    base = factors.fit_biases(train)
    model = factors.fit_factor_model(train, n_factors=5, iterations=10, reg=0.05, base=base)
    bias_rmse = evaluate.rating_error(factors.predict(test, base)).first()["rmse"]
    full_rmse = evaluate.rating_error(factors.predict(test, model)).first()["rmse"]
    assert full_rmse < 0.8 * bias_rmse
    rows = model.rows()
    assert rows.filter("entity = 'global'").count() == 1
    assert rows.filter("entity = 'user'").select(F.size("factors").alias("d")).distinct().collect()[0].d == 5


def test_one_fit_gives_the_model_of_every_stage(spark):
    train = _planted(spark, n_users=60, n_items=40)
    prep = factors.residuals(train, reg=0.05, bias_passes=2)
    stages = factors.fit_stages(prep, 4, [2, 5], 0.05, blocks=3)
    alone = factors.fit_stages(prep, 4, [2], 0.05, blocks=3)[2]
    vectors = lambda model: np.array([r.factors for r in model.users.orderBy("user_id").collect()])
    np.testing.assert_allclose(vectors(stages[2]), vectors(alone), atol=1e-5)
    assert vectors(stages[5]).shape == (60, 4) and np.abs(vectors(stages[5]) - vectors(alone)).max() > 1e-3
