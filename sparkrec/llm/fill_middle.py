"""Fill-in-the-middle examples: documents cut in three and put in a new order.

Texts are cut into units, each a word with the white space before it.  A
document's own hash draws the two cuts, the order of the pieces and whether the
document is rearranged at all, so examples do not depend on how rows are
partitioned.  Whole batches are cut at once: units become list arrays, their
ordinals within the document decide which piece they join, and the pieces are
joined back from filtered lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import text_groups
from sparkrec.llm.common import text_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
#: No UTF-8 text holds this byte, so it can part units.
BORDER = b"\xff"


def _joined(flat: pa.Array, parents: np.ndarray, chosen: np.ndarray, rows: int) -> pa.Array:
    """The chosen units of each document, joined."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(parents[chosen], minlength=rows))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(chosen)))
    return pc.binary_join(lists, b"")


def rearranged(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, suffix_first_percent: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(units, form, output) of every text (binary); ``draws`` holds four random numbers for each."""
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + BORDER)
    units = pc.split_pattern(marked, pattern=BORDER)
    flat, parents = units.flatten(), pc.list_parent_indices(units).to_numpy()
    # What follows the last border is an empty piece, so a text has one unit less than pieces.
    sizes = pc.list_value_length(units).to_numpy()
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    ordinals, counts = np.arange(len(flat)) - starts[parents], sizes.astype(np.int64) - 1

    one, two = draws[0] % (counts + 1), draws[1] % (counts + 1)
    first, second = np.minimum(one, two)[parents], np.maximum(one, two)[parents]
    roles = ordinals < first, (ordinals >= first) & (ordinals < second), ordinals >= second
    prefix, middle, suffix = (_joined(flat, parents, role, len(texts)) for role in roles)

    marks = [pa.scalar(mark.encode(), pa.binary()) for mark in (PREFIX, SUFFIX, MIDDLE)]
    join = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.binary()))
    orders = {PREFIX_FIRST: join(marks[0], prefix, marks[1], suffix, marks[2], middle), SUFFIX_FIRST: join(marks[1], suffix, marks[0], prefix, marks[2], middle)}
    holds_mark = pc.match_substring_regex(texts, pattern=b"<[PSM]>").to_numpy(zero_copy_only=False)
    plain = (counts == 0) | holds_mark | (draws[2] % 100 >= plain_percent)
    form = np.where(plain, PLAIN, np.where(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST))
    output = pc.if_else(pa.array(form == SUFFIX_FIRST), orders[SUFFIX_FIRST], orders[PREFIX_FIRST])
    return pa.array(counts), pa.array(form.tolist(), pa.string()), pc.if_else(pa.array(plain), texts, output)


def fill_in_middle(docs: DataFrame, seed: int = 42, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per input row: ``doc_id, n, form, output``.

    ``n`` counts the text's units and ``form`` names the order: ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the unchanged text.  Of all documents the share ``100 - plain_percent``
    stays plain, and so do empty texts and those that already hold a mark.  A
    null text counts as empty, and a missing id is hashed as an empty one.
    Repeated rows give equal examples; other columns are ignored.
    """
    doc_id = docs["doc_id"].cast("bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in text_groups(batch, as_texts=False):
                numbers = [part.column(f"draw{i}").to_numpy() for i in range(4)]
                yield pa.record_batch([part.column("doc_id"), *rearranged(part.column("text"), numbers, plain_percent, suffix_first_percent)],
                                      names=["doc_id", "n", "form", "output"])

    source = docs.select(doc_id.alias("doc_id"), *draws, text_of(docs).cast("binary").alias("text"))
    examples = source.mapInArrow(run, "doc_id bigint, n bigint, form string, output binary")
    return examples.withColumn("output", F.col("output").cast("string"))


def pieces_of(output: Column, form: Column) -> Column:
    """Struct of ``prefix, middle, suffix`` of an example; null for plain ones."""
    parts = F.split(output, "<[PSM]>", -1)
    piece = lambda prefix, middle, suffix: F.struct(parts[prefix].alias("prefix"), parts[middle].alias("middle"), parts[suffix].alias("suffix"))
    return F.when(form == PREFIX_FIRST, piece(1, 3, 2)).when(form == SUFFIX_FIRST, piece(2, 3, 1))


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    pieces = pieces_of(output, form)
    return F.coalesce(F.concat(pieces["prefix"], pieces["middle"], pieces["suffix"]), output)
