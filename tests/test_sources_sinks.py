"""Readers and writers: CSV exports and stored model tables survive a round trip."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import content, factors
from sparkrec.sources.tables import SCHEMAS, import_csv_exports, read_csv_export, read_table


def test_csv_export_edge_cases(spark, tmp_path):
    # made-up export rows: quoted commas, doubled quotes, a line break, leading zeros and the title NA
    path = os.path.join(str(tmp_path), "movies.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('movie_id,title,genres\n')
        fh.write('1,"Silent Harbor, The (1995)",Drama|Comedy\n')
        fh.write('2,"The ""Quoted"" One (2001)",(no genres listed)\n')
        fh.write('3,"Two\nLines (1999)",Action\n')
        fh.write('4,NA,Horror\n')
        fh.write('5,,Horror\n')
    rows = {r.movie_id: r for r in read_csv_export(spark, path, "movies").collect()}
    assert rows[1].title == "Silent Harbor, The (1995)"
    assert rows[2].title == 'The "Quoted" One (2001)'
    assert rows[3].title == "Two\nLines (1999)"
    assert rows[4].title == "NA" and rows[5].title is None
    links = os.path.join(str(tmp_path), "links.csv")
    with open(links, "w", encoding="utf-8") as fh:
        fh.write("movie_id,imdb_id,tmdb_id\n1,0114709,862\n2,0113497,\n")
    got = {r.movie_id: (r.imdb_id, r.tmdb_id) for r in read_csv_export(spark, links, "movie_links").collect()}
    assert got == {1: ("0114709", 862), 2: ("0113497", None)}


def test_import_keeps_every_value_and_the_order_of_films(spark, tmp_path):
    # Made-up exports in two files each, with text that readers like to change.
    texts = [" padded ", "NA", "None", 'a "quoted", one', "back\\slash", "line\r\nbreak", "no\u00a0break", None, "é"]
    rows = {
        "rating_log": [(1, 2, "NaN", 5, "2020-01-01T00:00:00.123456"), (1, 2, "3.5", None, "2020-03-29T02:30:00"), (1, 2, "3.5", None, "2020-03-29T02:30:00")],
        "movies": [(i, t, "Drama") for i, t in enumerate(texts)],
        "film_meta": [(t,) + (f"value {i}",) * 10 for i, t in enumerate(texts * 30)],
    }
    for name, table in rows.items():
        os.makedirs(tmp_path / f"{name}.csv")
        for part, half in enumerate((table[:2], table[2:])):
            with open(tmp_path / f"{name}.csv" / f"part-{part}.csv", "w", encoding="utf-8", newline="") as out:
                csv.writer(out, lineterminator="\n").writerows([SCHEMAS[name].names, *half])
    report = {(r.table_name, r.column_name): (r.n_rows, r.n_nulls, r.n_distinct) for r in import_csv_exports(spark, str(tmp_path), str(tmp_path / "out"), tuple(rows)).collect()}
    assert report["rating_log", "rating"] == (3, 0, 2) and report["rating_log", "ts"] == (3, 2, 1) and report["movies", "title"] == (9, 1, 8)
    back = lambda name, order: read_table(spark, str(tmp_path / "out"), name, order)
    assert [r.title for r in back("movies", False).orderBy("movie_id").collect()] == texts
    assert [r.id for r in back("film_meta", True).orderBy("src_file", "src_row").collect()] == texts * 30
    assert sorted(str(r.ingested_at) for r in back("rating_log", False).collect()) == ["2020-01-01 00:00:00.123456"] + ["2020-03-29 02:30:00"] * 2
    with pytest.raises(Exception, match="(?i)path"):
        import_csv_exports(spark, str(tmp_path), str(tmp_path / "other"), ("movie_links",))


def test_factor_model_round_trip(spark, tmp_path):
    users = spark.createDataFrame([(1, 0.5, 3, [1.0, 0.5])], "user_id long, bias double, n_ratings long, factors array<double>")
    items = spark.createDataFrame([(10, 0.25, 2, [1.0, 1.0])], "movie_id long, bias double, n_ratings long, factors array<double>")
    path = str(tmp_path / "model")
    factors.FactorModel(3.5, users, items).write(path)
    back = factors.FactorModel.read(spark, path)
    assert back.mu == 3.5
    assert [tuple(r) for r in back.users.collect()] == [tuple(r) for r in users.collect()]
    assert back.rows().filter("entity = 'global'").first().bias == 3.5


def test_content_index_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(1, "space war"), (2, "space robots"), (3, "war robots")], "content_id long, document string")
    index = content.fit_content_index(docs, stop_words=[])
    path = str(tmp_path / "index")
    index.write(path)
    back = content.ContentIndex.read(spark, path)
    assert back.n_documents == 3
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(back.weights) == key(index.weights) and key(back.vocab) == key(index.vocab)
    seeds = spark.createDataFrame([(1,)], "seed_id long")
    assert key(content.neighbours(back, seeds)) == key(content.neighbours(index, seeds))
