"""Schemas and readers of the input tables.

Every table is read with a declared schema, so a changed export fails loudly
instead of being re-inferred.  Parquet is the native format; CSV exports (quoted text with embedded newlines and
doubled quotes) are imported once into typed Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "rating_log": _schema(("user_id", L), ("movie_id", L), ("rating", D), ("ts", L), ("ingested_at", TS)),
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "movie_links": _schema(("movie_id", L), ("imdb_id", S), ("tmdb_id", L)),
    "film_meta": _schema(
        ("id", S), ("imdb_id", S), ("title", S), ("overview", S), ("genres", S),
        ("original_language", S), ("release_date", S), ("runtime", S), ("popularity", S),
        ("vote_average", S), ("vote_count", S),
    ),
    "film_credits": _schema(("id", S), ("cast", S), ("crew", S)),
    "film_keywords": _schema(("id", S), ("keywords", S)),
    "rec_requests": _schema(("request_id", L), ("user_id", L), ("movie_title", S), ("requested_at", TS)),
    "taste_profiles": _schema(("profile_id", L), ("profile_name", S), ("movie_title", S), ("rating", D)),
    "overview_labels": _schema(("content_id", L), ("label", S), ("labeled_at", TS)),
}

# Tables whose row position matters ("first row wins" rules).
ORDERED = {"film_meta", "film_credits", "film_keywords"}
#: Tables that arrive as raw CSV exports.
EXPORTS = ("rating_log", "movies", "movie_links", "film_meta", "film_credits", "film_keywords")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, with_order: bool = False) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    With ``with_order`` the frame gains ``src_file`` and ``src_row`` (the
    0-based row position inside its Parquet file), which together give the
    file order that "first row" rules need, without any shuffle or
    single-task numbering.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if with_order:
        df = df.withColumn("src_file", F.col("_metadata.file_path")).withColumn(
            "src_row", F.col("_metadata.row_index")
        )
    return df


#: Exports that hold text, whose quoted fields may contain line breaks.
WITH_TEXT = {name for name, schema in SCHEMAS.items() if any(f.dataType == S for f in schema)}


def read_csv_export(spark: SparkSession, path: str, name: str, with_order: bool = False) -> DataFrame:
    """Read the CSV export of table ``name`` at ``path``, a file or a folder of files, with its declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks, and
    backslashes are plain characters.  Empty fields become null, quoted or not;
    nothing else is changed, so padding and titles such as ``NA`` survive.  With
    ``with_order`` the frame gains ``src_file`` and ``src_row``, which order its
    rows as the files do.  Files with text are read whole by one task each, as
    line breaks in quotes leave no safe place to cut them; deliver large
    exports in several files.
    """
    schema = T.StructType([T.StructField(f.name, S if f.dataType == TS else f.dataType, True) for f in SCHEMAS[name]])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", name in WITH_TEXT)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    # Times are read as text and cast, which keeps microseconds and needs no time zone.
    typed = [F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) if f.dataType in (S, TS) else F.col(f.name) for f in SCHEMAS[name]]
    order = [F.col("_metadata.file_path").alias("src_file"), F.monotonically_increasing_id().alias("src_row")] if with_order else []
    return rows.select(*typed, *order)


def import_csv_exports(spark: SparkSession, csv_dir: str, out_dir: str, names: tuple[str, ...] = EXPORTS) -> DataFrame:
    """Write the exports ``<csv_dir>/<name>.csv`` as typed tables under ``out_dir``; one row per table and column with its counts.

    A missing export is an error before anything is written.  Tables for
    which first rows count keep their row order.  The result has ``n_rows``,
    ``n_nulls`` and the number of distinct values, NaN being one value.
    """
    exports = {name: read_csv_export(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name, name in ORDERED) for name in names}
    counts = None
    for name, rows in exports.items():
        if name in ORDERED:
            rows = rows.orderBy("src_file", "src_row").drop("src_file", "src_row")
        rows.write.mode("errorifexists").parquet(table_path(out_dir, name))
        table = read_table(spark, out_dir, name)
        # One aggregate per column reads that column alone and needs no copies of the rows.
        for column in table.columns:
            value = F.col(f"`{column}`")
            part = table.agg(F.count("*").alias("n_rows"), F.count_if(value.isNull()).alias("n_nulls"), F.count_distinct(value).alias("n_distinct"))
            part = part.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "n_rows", "n_nulls", "n_distinct")
            counts = part if counts is None else counts.unionByName(part)
    return counts


def _imported_sql() -> str:
    """Rows, empty fields and distinct values of every column of the raw tables, empty text counting as null."""
    value = lambda f: f"nullif(\"{f.name}\", '')" if f.dataType == S else f"\"{f.name}\""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, count(*) - count({value(f)}) AS n_nulls, count(DISTINCT {value(f)}) AS n_distinct FROM {name}"
        for name in EXPORTS for f in SCHEMAS[name])


IMPORTED_COLUMNS_SQL = _imported_sql()
