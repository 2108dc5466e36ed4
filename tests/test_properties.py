"""Distributed operators against brute force on small generated inputs."""

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkrec.operators import factors, fuzzy, ranking, split

T0 = dt.datetime(2020, 1, 1)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@pytest.fixture
def tiny_ranges(monkeypatch):
    """Force the multi-range path of the distributed ranking on small inputs."""
    monkeypatch.setattr(ranking, "RANGE_ROWS", 7)


def test_dense_index_multi_range(spark, tiny_ranges):
    ids = random.Random(3).sample(range(-500, 500), 60)
    df = spark.createDataFrame([(i,) for i in ids + ids[:10]], "id long")
    got = {r.id: r.idx for r in ranking.dense_index(df, "id").collect()}
    assert got == {v: k for k, v in enumerate(sorted(ids))}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.sampled_from([1.0, 3.5, 5.0]), st.integers(0, 2)), min_size=1, max_size=40))
def test_ordered_cut_matches_sort(spark, rows):
    ranking.RANGE_ROWS, saved = 5, ranking.RANGE_ROWS
    try:
        df = spark.createDataFrame(rows, "a long, b long, c double, d long")
        for pos in {0, 1, len(rows) // 2, len(rows)}:
            out = ranking.split_at(df, ["a", "b", "c", "d"], pos, "first", "second")
            first = sorted(tuple(r)[:4] for r in out.filter("part = 'first'").collect())
            assert first == sorted(rows)[:pos]
            assert out.count() == len(rows)
    finally:
        ranking.RANGE_ROWS = saved


def _ratings(spark, rows):
    return spark.createDataFrame(
        [(u, m, r, T0 + dt.timedelta(seconds=s)) for u, m, r, s in rows],
        "user_id long, movie_id long, rating double, rated_at timestamp_ntz",
    )


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), st.sampled_from([2.0, 4.0]), st.integers(0, 3)), min_size=1, max_size=50))
def test_random_split_exact_and_stable(spark, rows):
    df = _ratings(spark, rows + rows[:5])
    n = df.count()
    a = split.random_split(df, 0.2, seed=42)
    b = split.random_split(df.repartition(3), 0.2, seed=42)
    key = lambda d: sorted((r.user_id, r.movie_id, r.rating, r.rated_at, r.part) for r in d.collect())
    assert key(a) == key(b)
    assert a.filter("part = 'test'").count() == -(-n * 2 // 10)
    assert sorted(tuple(r)[:4] for r in a.collect()) == sorted(tuple(r) for r in df.collect())


def test_split_of_hot_copies(spark):
    """A group of identical rows holding most of the data still splits to the exact size."""
    rows = [(1, 1, 4.0, 0)] * 300 + [(u, u, 3.0, u) for u in range(2, 50)]
    df = _ratings(spark, rows)
    out = split.temporal_split(df, 0.2)
    assert out.count() == len(rows)
    assert out.filter("part = 'train'").count() == (len(rows) * 8) // 10


def _model(spark, n_users, n_items, dim, seed):
    rng = np.random.default_rng(seed)
    P = rng.normal(size=(n_users, dim))
    Q = rng.normal(size=(n_items, dim))
    P[0] = 0.0  # a zero vector
    bu, bi = rng.normal(size=n_users), rng.normal(size=n_items)
    users = spark.createDataFrame([(i, float(bu[i]), 1, [float(x) for x in P[i]]) for i in range(n_users)],
                                  "user_id long, bias double, n_ratings long, factors array<double>")
    items = spark.createDataFrame([(i, float(bi[i]), 1, [float(x) for x in Q[i]]) for i in range(n_items)],
                                  "movie_id long, bias double, n_ratings long, factors array<double>")
    return factors.FactorModel(3.0, users, items), P, Q, bu, bi


@SETTINGS
@given(st.lists(st.text(alphabet="abcde ", min_size=1, max_size=9), min_size=1, max_size=12, unique=True),
       st.lists(st.text(alphabet="abcde ", min_size=1, max_size=9), min_size=1, max_size=6, unique=True))
def test_fuzzy_join_is_lossless(spark, titles, queries):
    keys = {t: i for i, t in enumerate(titles)}
    tdf = spark.createDataFrame(list(keys.items()), "title_key string, content_id long")
    qdf = spark.createDataFrame([(q,) for q in queries], "query_key string")
    got = sorted((r.query_key, r.rank, r.candidate_key, r.content_id, round(r.ratio, 12)) for r in fuzzy.close_matches(qdf, tdf).collect())
    want = sorted((a, b, c, d, round(e, 12)) for a, b, c, d, e in fuzzy.brute_force_matches(queries, keys))
    assert got == want


@SETTINGS
@given(st.text(alphabet="abcx ", min_size=1, max_size=20), st.lists(st.text(alphabet="abcx ", max_size=25), min_size=1, max_size=8), st.sampled_from([1, 4, 9]))
def test_common_lengths_of_a_title_block(query, titles, times):
    def lcs(a, b):
        prev = [0] * (len(b) + 1)
        for ch in a:
            cur = [0]
            for j, bj in enumerate(b):
                cur.append(prev[j] + 1 if ch == bj else max(prev[j + 1], cur[j]))
            prev = cur
        return prev[-1]

    query, block = query * times, fuzzy.TitleBlock([t * times for t in titles])  # repeated texts span several 64-bit words
    assert list(block.common_lengths(query, 0, len(titles))) == [lcs(t, query) for t in block.titles]


def test_close_titles_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "HELD_TITLES", 7)
    rng = random.Random(11)
    titles = {"".join(rng.choice("abcdefghij ") for _ in range(rng.randint(3, 14))): i for i in range(40)}
    titles |= {"é" * 70 + "ab" * 40: 98, "harbor " * 30: 99}
    queries = ["".join(rng.choice("abcdefghij ") for _ in range(rng.randint(3, 14))) for _ in range(15)] + list(titles)[:3]
    queries += ["é" * 68 + "ba" * 40, "harbour " * 28]
    want = sorted((a, b, c, d, round(e, 12)) for a, b, c, d, e in fuzzy.brute_force_matches(queries, titles))
    tdf = spark.createDataFrame([*titles.items(), ("", 1), (None, 2)], "title_key string, content_id long")
    qdf = spark.createDataFrame([(q,) for q in [*queries, "", None, queries[0]]], "query_key string")

    def found(queries, titles):
        return sorted((r.query_key, r.rank, r.candidate_key, r.content_id, round(r.ratio, 12)) for r in fuzzy.close_matches(queries, titles).collect())

    assert found(qdf, tdf) == want and {98, 99} <= {row[3] for row in want}
    assert found(qdf, tdf.limit(0)) == found(qdf.limit(0), tdf) == []


def test_approximate_neighbours_join_no_film_pairs(spark):
    """Lists equal those of all films that share a heavy term, and no plan step pairs films by a join."""
    import random

    from sparkrec.operators import content

    draw = random.Random(3)
    films = [(i, " ".join(draw.choices([f"word{n}" for n in range(40)], k=12) + ["always", f"pair{i // 2}"])) for i in range(150)]
    index = content.fit_content_index(spark.createDataFrame(films, "content_id long, document string"))
    seeds = spark.createDataFrame([(i,) for i in range(0, 150, 7)], "seed_id long")
    weights = {i: {} for i, _ in films}
    for r in index.weights.collect():
        weights[r.content_id][r.term] = r.weight
    for least in (0.1, 0.6):
        want = []
        for (seed,) in seeds.collect():
            rest, heavy = 0.0, set()
            for term, weight in sorted(sorted(weights[seed].items(), reverse=True), key=lambda x: x[1]):
                rest += weight**2
                heavy |= {term} if rest >= least**2 else set()
            scores = [(-round(sum(w * weights[f].get(t, 0.0) for t, w in weights[seed].items()), 9), f) for f in weights if f != seed and heavy & set(weights[f])]
            want += [(seed, rank, f) for rank, (_, f) in enumerate(sorted(scores)[:10], 1)]
        found = content.approximate_neighbours(index, seeds, 10, least)
        assert sorted((r.seed_id, r.rank, r.content_id) for r in found.collect()) == sorted(want)
        assert "Join Inner" not in found._jdf.queryExecution().optimizedPlan().toString()
