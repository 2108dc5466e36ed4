"""Tokenising by distinct chunks: each distinct chunk of a text is segmented once.

Tokenizers whose pieces never cross a space give the same ids for a whole
text as for its space-separated chunks one after the other.  A table per task
maps every distinct chunk to its ids; texts are then a lookup per chunk and
one vectorised gather that puts the ids back in order.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about so many characters, to bound the chunk lists held at once.
GROUP_CHARS = 2_000_000
#: A table that grew beyond so many chunks is begun anew; ids stay the same.
TABLE_CHUNKS = 600_000


class ChunkTable:
    """Ids of texts through a table of distinct chunks.

    ``split`` cuts a text into chunks; ``encode`` segments a list of chunks;
    ``whole`` segments one text directly.  ``separable`` tells whether a chunk
    may be segmented on its own; a text with any other chunk goes to ``whole``.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]],
                 whole: Callable[[str], list[int]], separable: Callable[[str], bool]) -> None:
        self.split, self.encode, self.whole, self.separable = split, encode, whole, separable
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.lengths = array("i"), array("q"), array("q")

    def _learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.index]
        alone = [c for c in new if self.separable(c)]
        for chunk, ids in zip(alone, self.encode(alone)):
            self.index[chunk] = len(self.starts)
            self.starts.append(len(self.ids))
            self.lengths.append(len(ids))
            self.ids.extend(ids)
        if len(alone) < len(new):
            for chunk in set(new).difference(alone):
                self.index[chunk] = len(self.starts)
                self.starts.append(0)
                self.lengths.append(-1)

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        if len(self.index) > TABLE_CHUNKS:
            self._clear()
        parts = [self.split(text) if text else [] for text in texts]
        chunks = [chunk for part in parts for chunk in part]
        self._learn(set(chunks))
        at = np.fromiter(map(self.index.__getitem__, chunks), np.int64, len(chunks))
        starts, lengths = np.array(self.starts)[at], np.array(self.lengths)[at]
        ends = np.cumsum(np.array([len(part) for part in parts], np.int64))
        odd = np.unique(np.searchsorted(ends, np.flatnonzero(lengths < 0), side="right"))
        if len(odd):
            return self._with_whole(texts, set(odd.tolist()))
        before = np.cumsum(lengths) - lengths
        ids = np.frombuffer(self.ids, np.int32)[np.repeat(starts - before, lengths) + np.arange(lengths.sum())] if len(at) else np.empty(0, np.int32)
        per_text = np.diff(np.concatenate([[0], np.concatenate([[0], np.cumsum(lengths)])[ends]]))
        return ids, per_text

    def _with_whole(self, texts: list[str], odd: set[int]) -> tuple[np.ndarray, np.ndarray]:
        plain, sizes = self.ids_of([t for i, t in enumerate(texts) if i not in odd])
        cuts = iter(np.split(plain, np.cumsum(sizes)[:-1]) if len(sizes) else [])
        each = [np.array(self.whole(t), np.int32) if i in odd else next(cuts) for i, t in enumerate(texts)]
        return np.concatenate(each), np.array([len(x) for x in each])


def text_groups(batch: pa.RecordBatch, column: str = "text", as_texts: bool = True) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """``batch`` in slices of bounded text length, with the texts of each (none unless ``as_texts``)."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GROUP_CHARS, side="right")))
        part = batch.slice(at, to - at)
        yield part, part.column(column).to_pylist() if as_texts else []
        at = to
