"""Removal of multi-line passages that other documents already hold.

A hash rolls over the hashes of neighbouring lines, two of them or as many
short ones as make up a provable length.  Where its value is known from an
earlier document, the lines belong to a shared chunk, and the chunk
ends where the value is new: boundaries depend on the lines around them alone,
so they do not shift when text is inserted elsewhere.  A line of more
than fifty words counts as a chunk by itself.  Lines are removed only
after their text was compared with that of the earlier document, and only
where a run of such lines has more than fifty words: a few lines of dialogue
that two documents share by chance stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.common import NO_ID, text_of
from sparkrec.operators.common import broadcast_if_small, stored

#: Neighbouring lines shorter than this together may repeat by chance and prove nothing; more lines are taken until they reach it.
WINDOW_CHARS = 40
#: A passage has more words than this, on one line or on several.
PASSAGE_WORDS = 50
#: Scripts without spaces between words count by characters.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORDS = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


def _words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(WORDS))


def _filled(lines: Column) -> Column:
    """Place, length and hash of every line that is not blank, whether it is a passage by itself, and its number among these lines."""
    long = lambda line: (F.length(line) > PASSAGE_WORDS) & (_words(line) > PASSAGE_WORDS)
    known = F.transform(lines, lambda line, i: F.struct(
        i.alias("at"), F.length(line).alias("size"), F.xxhash64(line).alias("hash"), (F.trim(line) != "").alias("filled"), long(line).alias("long")))
    return F.transform(F.filter(known, lambda x: x["filled"]), lambda x, number: x.withField("number", number))


def _windows(filled: Column) -> Column:
    """(first, last, number of the first, rolling hash) of the least neighbouring lines from each line on and up to each line that prove something, and of every long line.

    Both directions are needed: the last lines of a passage are too short to
    begin a window, and the first ones to end one.
    """
    window = lambda first, last, number, size, rolling: F.struct(first.alias("first"), last.alias("last"), number.alias("number"), size.alias("size"), rolling.alias("rolling"))
    down = lambda w, x: window(w["first"], x["at"], w["number"], w["size"] + x["size"], F.xxhash64(w["rolling"], x["hash"]))
    up = lambda w, x: window(x["at"], w["last"], x["number"], w["size"] + x["size"], F.xxhash64(x["hash"], w["rolling"]))
    grown = lambda pair, lines, more: F.aggregate(lines, pair, lambda w, x: F.when(w["size"] >= WINDOW_CHARS, w).otherwise(more(w, x)))
    # A line that is not blank has a character at least, which bounds the lines of a window.
    most = WINDOW_CHARS - 2
    below = lambda i: F.slice(filled, i + 3, F.lit(most))
    above = lambda i: F.reverse(F.slice(filled, F.greatest(i - most, F.lit(0)) + 1, F.least(i, F.lit(most))))

    after = F.slice(filled, 2, F.greatest(F.size(filled) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(filled, 1, F.size(after)), after, lambda a, b: window(a["at"], b["at"], a["number"], a["size"] + b["size"], F.xxhash64(a["hash"], b["hash"])))
    enough = F.transform(pairs, lambda p, i: F.when(p["size"] >= WINDOW_CHARS, F.array(p)).otherwise(F.array(grown(p, below(i), down), grown(p, above(i), up))))
    paragraphs = F.transform(F.filter(filled, lambda x: x["long"]), lambda x: window(x["at"], x["at"], x["number"], x["size"], F.xxhash64(x["hash"])))
    return F.concat(F.filter(F.flatten(enough), lambda w: w["size"] >= WINDOW_CHARS), paragraphs)


def _passages(copied: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``gone``, the places of all copied lines in runs of more than ``PASSAGE_WORDS`` words.

    Along the copied lines of a document, a line's number less its rank stays
    the same until a line of its own lies between.
    """
    lines = copied.select(*key, "number", F.posexplode(F.arrays_zip("places", "text")).alias("i", "line"))
    lines = lines.groupBy(*key, (F.col("number") + F.col("i")).alias("number")).agg(F.first("line.places").alias("at"), F.first(_words(F.col("line.text"))).alias("words"))
    ordered = lines.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("number", "at", "words"))).alias("lines"))
    runs = ordered.select(*key, F.posexplode("lines").alias("i", "line")).groupBy(*key, (F.col("line.number") - F.col("i")).alias("run"))
    long = runs.agg(F.sum("line.words").alias("words"), F.collect_list("line.at").alias("at")).filter(F.col("words") > PASSAGE_WORDS)
    return long.groupBy(*key).agg(F.flatten(F.collect_list("at")).alias("gone"))


def remove_shared_passages(docs: DataFrame, counted: str | None = "removed_lines") -> DataFrame:
    """``docs`` without the passages that a document of smaller id holds, and the number of removed lines in ``counted``.

    A passage has more than ``PASSAGE_WORDS`` words, on one line or on
    neighbouring ones.  The document with the smallest ``doc_id`` keeps it, so
    a full copy of another long document becomes empty; no row is dropped.
    Repetition within one document and shorter passages stay.  Rows of one id
    are one document, as are all rows without an id, which come last.  A null
    text stays null.  An input column of the name ``counted`` is replaced (None
    adds no such column); all other columns stay as they are.
    """
    doc_id, text_hash = F.coalesce(docs["doc_id"], F.lit(NO_ID)).alias("id"), F.xxhash64(text_of(docs)).alias("hash")
    key = ["id", "hash"]
    keyed = docs.select(doc_id, text_hash, text_of(docs).alias("text"))
    lines = F.split("text", "\n").alias("lines")
    windows = keyed.select(*key, _filled(lines).alias("filled")).select(*key, F.explode(_windows(F.col("filled"))).alias("w")).select(*key, "w.first", "w.last", "w.number", "w.rolling")
    windows = stored(windows, "line-windows")  # read twice, and much smaller than the texts
    shared = windows.groupBy("rolling").agg(F.min("id").alias("owner"), F.max("id").alias("other")).filter("owner < other").drop("other")
    found = windows.join(broadcast_if_small(stored(shared, "shared-windows")), "rolling")
    marks = found.groupBy(*key).agg(F.collect_set(F.struct("first", "last", "number", "rolling", "owner")).alias("marks"))

    # These tables grow with the corpus, so documents meet them in merge joins at every size.
    # The text of shared windows alone is fetched and compared.
    line = lambda at: F.col("lines")[at]
    places = lambda m: F.filter(F.sequence(m["first"], m["last"]), lambda at: F.trim(line(at)) != "")
    with_text = F.transform("marks", lambda m: F.struct(
        places(m).alias("places"), m["number"].alias("number"), m["rolling"].alias("rolling"), m["owner"].alias("owner"), F.transform(places(m), line).alias("text")))
    inside = keyed.join(stored(marks, "marked-documents").hint("merge"), key).select(*key, "marks", lines)
    inside = stored(inside.select(*key, F.explode(with_text).alias("w")).select(*key, "w.*"), "shared-lines")
    original = inside.filter("id = owner").groupBy("rolling").agg(F.min("text").alias("original"))
    copied = inside.filter("id > owner").join(broadcast_if_small(stored(original, "original-lines")), "rolling").filter("text = original")

    whole = docs.select(doc_id, text_hash, F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    marked = whole.join(stored(_passages(copied, key), "removed-lines").hint("merge"), key, "left").withColumn("lines", F.split("row.text", "\n"))
    rest = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(rest, line), "\n"))
    columns = [(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != counted]
    return marked.select(*columns, *([F.coalesce(F.size("gone"), F.lit(0)).alias(counted)] if counted else []))
