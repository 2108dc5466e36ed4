"""Literal cells and white-space rules, including made-up corrupt cells."""

from pyspark.sql import functions as F

from sparkrec.functions.literals import decode_cell, decode_entries, first_director, is_plain, names_of
from sparkrec.functions.numbers import finite_number, integer_part, release_year
from sparkrec.functions.text import name_token, strip_ws, title_key, word_count


def test_decode_cell_edge_cases():
    # made-up cells covering the export's corruptions
    assert decode_cell(None) == ([], True)
    assert decode_cell("") == ([], True)
    assert decode_cell("[]") == ([], True)
    assert decode_cell("[{'name': 'Cut") == ([], False)
    assert decode_cell("{'name': 'Solo'}") == ([], True)
    entries, ok = decode_cell("[{'name': 'A', 'profile_path': None, 'adult': True}, 'bare', {'job': 'Director'}]")
    assert ok and entries == [{"name": "A", "job": None}, {"name": None, "job": "Director"}]
    entries, ok = decode_cell('[{"name": "O\'Brien"}, {\'name\': \'No\\xa0Break\'}]')
    assert ok and [e["name"] for e in entries] == ["O'Brien", "No\xa0Break"]


def test_names_and_director(spark):
    df = spark.createDataFrame(
        [("[{'name': 'A'}, {'id': 3}, 'x', {'name': 'B'}]", "[{'job': 'Writer', 'name': 'W'}, {'job': 'Director', 'name': 'D1'}, {'job': 'Director', 'name': 'D2'}]"),
         (None, "[{'job': 'Writer', 'name': 'W'}]"),
         ("[{broken", None)],
        "cast string, crew string",
    )
    rows = df.select(
        names_of(decode_entries(F.col("cast"))["entries"]).alias("names"),
        first_director(decode_entries(F.col("crew"))["entries"]).alias("director"),
    ).collect()
    assert rows[0]["names"] == ["A", "B"] and rows[0]["director"] == "D1"
    assert rows[1]["names"] == [] and rows[1]["director"] == ""
    assert rows[2]["names"] == [] and rows[2]["director"] == ""


def test_native_decoding_equals_python(spark, odd):
    # made-up cells at the border between plain literals and the rest
    plain = ["[]", "[{'name': 'A'}]", "[{'id': 7, 'name': 'Zoë: 😀, {x}'}, {'job': 'Director', 'name': ''}]", "[{'name': 12, 'job': 0}]",
             "[{'name': 'A', 'name': 'B'}]", "[{'Name': 'A', 'names': 'B'}]", "[" + ", ".join(f"{{'id': {i}, 'name': 'N{i}'}}" for i in range(50_000)) + "]"]
    other = [None, "", "[", "[{}]", "[{'name': 'A'},]", "[{'name': 'A'}, 'b': 2, {'c': 3}]", "[{'name': 007}]", "[{'name': 1.50}]", "[{'name': -1}]", "[{'name': None}]", "[{'name': null}]",
             "[{'name': {'a': 1}}]", "['x', {'name': 'B'}]", "[{'name': 'a\\tb'}]", "[{'name': 'a\tb'}]", "[{'name': 'a\nb'}]", '[{"name": "O\'Brien"}]', "[{'name': 'A' 'B'}]", "{'name': 'A'}", "[{'name': 'A'}]\n"]
    made_up = spark.createDataFrame([(c,) for c in plain + other], "cell string")
    cells = made_up
    for table, column in [("film_credits", "cast"), ("film_credits", "crew"), ("film_keywords", "keywords"), ("film_meta", "genres")]:
        cells = cells.unionByName(spark.read.parquet(f"{odd}/{table}.parquet").select(F.col(column).alias("cell")))
    for row in cells.select("cell", decode_entries(F.col("cell")).alias("d")).collect():
        assert ([e.asDict() for e in row["d"]["entries"]], row["d"]["ok"]) == decode_cell(row["cell"]), (row["cell"] or "")[:200]
    assert made_up.filter(is_plain(F.col("cell"))).count() == len(plain)


def test_white_space_rules(spark):
    df = spark.createDataFrame([(" \tThe  Matrix  ",), ("Jean-Luc Picard",), ("",)], "t string")
    rows = df.select(title_key(F.col("t")).alias("k"), name_token(F.col("t")).alias("n"), strip_ws(F.col("t")).alias("s"),
                     word_count(F.col("t")).alias("w")).collect()
    assert rows[0]["k"] == "the  matrix" and rows[0]["w"] == 2
    assert rows[1]["n"] == "jean-lucpicard" and rows[1]["w"] == 2
    assert rows[2]["k"] == "" and rows[2]["w"] == 0


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("12.0",), ("12",), ("",), ("junk",), ("NaN",), ("1d",), (" 7 ",), ("inf",), ("2001-02-03",)], "v string")
    rows = df.select(finite_number(F.col("v")).alias("x"), integer_part(F.col("v")).alias("i")).collect()
    assert [r["x"] for r in rows] == [12.0, 12.0, None, None, None, None, 7.0, None, None]
    assert [r["i"] for r in rows] == [12, 12, None, None, None, None, 7, None, None]


def test_release_year(spark):
    df = spark.createDataFrame([("1995-06-15",), ("1995-6-5",), ("1995",), ("unknown",), (None,), ("1995-13-01",), ("1995-06",)], "d string")
    assert [r["y"] for r in df.select(release_year(F.col("d")).alias("y")).collect()] == [1995, 1995, 1995, 0, 0, 0, 0]
