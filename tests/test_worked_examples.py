"""Small hand-checked examples for the core formulas."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import catalog as cat
from sparkrec.operators import content, evaluate, factors, fuzzy, prepare, split

T0 = dt.datetime(2020, 1, 1)


def test_preparation_filters_run_once(spark):
    rows = [(1, 10), (1, 20), (2, 10), (2, 30), (3, 20)]
    df = spark.createDataFrame([(u, i, 3.0, T0) for u, i in rows], "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    out = prepare.prepare_ratings(df, min_user=2, min_movie=2)
    assert sorted((r.user_id, r.movie_id) for r in out.collect()) == [(1, 10), (2, 10)]


def test_error_and_ranking_metrics(spark):
    rows = [(1, 1, 5.0, 4.5), (1, 2, 2.0, 4.0), (1, 3, 4.0, 3.0), (1, 4, 4.0, 2.0), (2, 1, 3.0, 4.0), (3, 1, 4.0, 2.0)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, prediction double")
    pr = evaluate.precision_recall_at_k(df, k=3, threshold=3.5).first()
    err = evaluate.rating_error(df).first()
    assert pr["precision_at_k"] == pytest.approx(1 / 3, abs=1e-6)
    assert pr["recall_at_k"] == pytest.approx(0.555556, abs=1e-6)
    assert err["rmse"] == pytest.approx(1.541104, abs=1e-6)
    assert err["mae"] == pytest.approx(1.416667, abs=1e-6)
    assert pr["n_users"] == 3


def test_metrics_of_empty_input(spark):
    df = spark.createDataFrame([], "user_id long, movie_id long, rating double, prediction double")
    pr = evaluate.precision_recall_at_k(df).first()
    assert (pr["precision_at_k"], pr["recall_at_k"], pr["n_users"]) == (0.0, 0.0, 0)
    assert evaluate.rating_error(df).first()["n_pairs"] == 0


def test_trending_weighted_rating(spark):
    votes = [(1, 10.0), (2, 0.0), (10, 6.0), (50, 8.0), (100, 7.0)]
    df = spark.createDataFrame(
        [(i + 1, f"t{i}", 2000, [], avg, v, 1.0) for i, (v, avg) in enumerate(votes)],
        "content_id long, title string, year int, genres array<string>, vote_average double, vote_count long, popularity double",
    )
    rows = cat.trending(df).collect()
    assert [round(r.score, 6) for r in rows] == [7.178261, 6.76338]
    assert [r.content_id for r in rows] == [4, 5]


def test_tfidf_and_neighbours(spark):
    docs = spark.createDataFrame(
        [(1, "space war of robots"), (2, "space war"), (3, "war robots robots"), (4, "lonely")], "content_id long, document string"
    )
    index = content.fit_content_index(docs, stop_words=["of"])
    vocab = {r.term: r for r in index.vocab.collect()}
    assert sorted(vocab) == ["robots", "space", "space war", "war", "war robots"]
    assert vocab["war"].idf == pytest.approx(1.223144, abs=1e-6)
    assert vocab["space"].idf == pytest.approx(1.510826, abs=1e-6)
    assert [vocab[t].term_id for t in sorted(vocab)] == [0, 1, 2, 3, 4]
    norms = index.weights.groupBy("content_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(r.n == pytest.approx(1.0) for r in norms) and {r.content_id for r in norms} == {1, 2, 3}
    seeds = spark.createDataFrame([(1,), (2,), (4,)], "seed_id long")
    nb = {(r.seed_id, r.content_id): (r.rank, r.score) for r in content.neighbours(index, seeds, k=3).collect()}
    assert nb[(1, 2)][1] == pytest.approx(0.755244, abs=1e-6)
    assert nb[(1, 3)][1] == pytest.approx(0.712403, abs=1e-6)
    assert nb[(2, 3)][1] == pytest.approx(0.169132, abs=1e-6)
    # the termless seed gets zero-score fill in id order, never itself
    assert [nb[(4, c)] for c in (1, 2, 3)] == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert all(s != c for s, c in nb)


def test_prediction_fallbacks(spark):
    users = spark.createDataFrame([(1, 0.5, 1, [1.0, 0.5])], "user_id long, bias double, n_ratings long, factors array<double>")
    items = spark.createDataFrame([(10, 0.25, 1, [1.0, 1.0])], "movie_id long, bias double, n_ratings long, factors array<double>")
    model = factors.FactorModel(3.5, users, items)
    pairs = spark.createDataFrame([(1, 10), (1, 99), (9, 10), (9, 99)], "user_id long, movie_id long")
    got = {(r.user_id, r.movie_id): r.prediction for r in factors.predict(pairs, model).collect()}
    assert got == {(1, 10): 5.0, (1, 99): 4.0, (9, 10): 3.75, (9, 99): 3.5}


def test_fuzzy_ratio_and_order(spark):
    assert fuzzy.ratio("the matrix 2", "matrix") == pytest.approx(0.666667, abs=1e-6)
    titles = spark.createDataFrame([("the matrix 2", 1), ("abcx", 2), ("abcy", 3), ("abcz", 4)], "title_key string, content_id long")
    queries = spark.createDataFrame([("matrix",), ("abcd",)], "query_key string")
    got = {(r.query_key, r.rank): r.candidate_key for r in fuzzy.close_matches(queries, titles).collect()}
    assert got[("matrix", 1)] == "the matrix 2"
    assert [got[("abcd", i)] for i in (1, 2, 3)] == ["abcz", "abcy", "abcx"]


@pytest.mark.parametrize("same_time", [True, False])
def test_split_sizes(spark, same_time):
    rows = [(u, 10 + u, 4.0, T0 if same_time else T0 + dt.timedelta(days=u)) for u in range(7)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    rnd = {r.part: r.n for r in split.random_split(df, 0.2).groupBy("part").agg(F.count("*").alias("n")).collect()}
    tmp = split.temporal_split(df, 0.2)
    counts = {r.part: r.n for r in tmp.groupBy("part").agg(F.count("*").alias("n")).collect()}
    assert rnd == {"train": 5, "test": 2} and counts == {"train": 5, "test": 2}
    if not same_time:
        assert sorted(r.user_id for r in tmp.filter("part = 'test'").collect()) == [5, 6]


def test_explanation_tokens(spark):
    docs = spark.createDataFrame([(1, "the lost robots of mars."), (2, "robots of the mars")], "content_id long, document string")
    pairs = spark.createDataFrame([(1, 2)], "seed_id long, content_id long")
    assert content.explanations(pairs, docs).first().matched_on == "robots, the"
    none = spark.createDataFrame([(1, "ab cd"), (2, "xy")], "content_id long, document string")
    assert content.explanations(pairs, none).first().matched_on == content.NO_SHARED_TOKENS
