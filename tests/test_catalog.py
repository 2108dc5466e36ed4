"""Catalog building on the odd tables: laws of the cleaning rules."""

from pyspark.sql import functions as F

from sparkrec.plans import queries as q
from sparkrec.plans.dataset import Dataset


def test_cleaning_report_sums_to_inputs(spark, odd):
    ds = Dataset(spark, odd)
    report = {(r.table_name, r.reason): r.n_rows for r in q.catalog_cleaning_report(spark, odd).collect()}
    for name in ("film_meta", "film_credits", "film_keywords"):
        assert sum(v for (t, _), v in report.items() if t == name) == ds.table(name).count()
    assert report[("film_meta", "kept")] == q.build_film_catalog(spark, odd).count()


def test_catalog_keys_and_documents(spark, odd):
    cat = q.build_film_catalog(spark, odd)
    assert cat.count() == cat.select("content_id").distinct().count()
    docs = q.item_documents(spark, odd)
    assert docs.filter(F.col("document") == "").count() == 0
    titles = q.title_index(spark, odd)
    assert titles.count() == titles.select("title_key").distinct().count()
    assert titles.join(cat, "content_id", "left_anti").count() == 0


def test_decoded_cells_cover_every_row(spark, odd):
    ds = Dataset(spark, odd)
    cells = q.decode_nested_cells(spark, odd)
    n_credits, n_keywords = ds.table("film_credits").count(), ds.table("film_keywords").count()
    assert cells.count() == 2 * n_credits + n_keywords
    rows = cells.filter("table_name = 'film_credits' AND column_name = 'cast'").select("row_no").collect()
    assert sorted(r.row_no for r in rows) == list(range(n_credits))


def test_weights_have_unit_norm(spark, odd):
    w = q.build_content_index(spark, odd)
    norms = w.groupBy("content_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n"))
    assert norms.filter(F.abs(F.col("n") - 1) > 1e-9).count() == 0


def test_content_neighbours_laws(spark, odd):
    nb = q.content_neighbours(spark, odd)
    assert nb.filter(F.col("seed_id") == F.col("content_id")).count() == 0
    per_seed = nb.groupBy("seed_id").agg(F.count("*").alias("n"), F.max("rank").alias("m")).collect()
    n_docs = q.item_documents(spark, odd).count()
    assert all(r.n == min(10, n_docs - 1) == r.m for r in per_seed)


def test_approximate_neighbours_recall(spark, sf001):
    from sparkrec.operators import content

    ds = Dataset(spark, sf001)
    exact = content.neighbours(ds.content_index, ds.seeds, 10).filter("score > 0").collect()
    approx = q.approx_content_neighbours(spark, sf001).collect()
    found = {(r.seed_id, r.content_id) for r in approx}
    per_seed = {}
    for r in exact:
        hit, total = per_seed.get(r.seed_id, (0, 0))
        per_seed[r.seed_id] = (hit + ((r.seed_id, r.content_id) in found), total + 1)
    recall = sum(h / t for h, t in per_seed.values()) / len(per_seed)
    assert recall >= 0.9
    assert all(r.seed_id != r.content_id for r in approx)
