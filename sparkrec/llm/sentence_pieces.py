"""SentencePiece encoding and decoding of whole text columns.

No piece of the usual models crosses a white-space marker, so a text's ids are
those of its marked words one after the other.  Every task segments each
distinct marked word once and joins the ids back by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import ChunkTable, text_groups
from sparkrec.llm.common import text_of

MARKER = "▁"


def word_table(model: sentencepiece.SentencePieceProcessor) -> ChunkTable:
    """A table of marked words; a model with pieces across markers gets whole texts."""
    crossing = any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.vocab_size()))
    encode = lambda texts: model.encode(texts, num_threads=1)
    # An empty chunk stands for repeated, leading or trailing spaces, which can form pieces together.
    return ChunkTable((lambda text: [text]) if crossing else (lambda text: text.split(" ")), encode, model.encode,
                      lambda word: crossing or (word != "" and MARKER not in word))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` of every row, exactly as the library encodes the whole text.

    No begin or end ids are added.  A null text counts as empty and has no
    ids; repeated rows stay separate; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(sentencepiece.SentencePieceProcessor(model_file=model_file))
        for batch in batches:
            for part, texts in text_groups(batch):
                ids, sizes = table.ids_of(texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), text_of(docs).alias("text")).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, text``: the text that the library decodes from each row's ids (null ids: empty)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = (model.decode(ids.as_py() or []) for ids in batch.column("ids"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")
