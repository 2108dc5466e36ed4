"""Licence mentions and licence texts in documents.

A suffix automaton over the words of all licence templates reads each document
once and knows at every word the longest piece of any template that ends
there.  Long pieces that follow one another in the document and in a template
are chained into a span, and a span that covers enough of its template names
the licence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import text_groups
from sparkrec.llm.common import text_of

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual licence notices, several for licences whose headers have more than one sentence.
NOTICES = {
    "gpl": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
            " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",),
    "lgpl": ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",),
    "agpl": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",),
    "apache": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS,"
               " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "may be used to endorse or promote products derived from this software without specific prior written permission"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0",),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0",),
    "all-rights-reserved": ("All rights reserved",),
}
LEAST_MATCH = 3
MOST_GAP = 8
#: A notice of at least so many words may lack some of them; names of licences often differ in one word, so short ones must be complete.
LONG_NOTICE, LEAST_COVER = 15, 0.7

#: Letters, digits and all bytes of other alphabets form words; A-Z become a-z and everything else parts words.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: Where the state's strings end, as (template, position after the last word).
    ends: set[tuple[int, int]] = field(default_factory=set)
    #: Phrases that every long enough match in this state ends with, as (words, phrase).
    phrases: list[tuple[int, int]] = field(default_factory=list)


class TemplateAutomaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, tuple[str, ...]]) -> None:
        self.phrases = [(tuple(words_of(p.encode())), label) for p, label in phrases.items()]
        self.templates = self.phrases + [(tuple(words_of(notice.encode())), label) for label, texts in notices.items() for notice in texts]
        self.codes = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in self.templates for w in words), 1)}
        self.states = [State(0)]
        for number, (words, _) in enumerate(self.templates):
            last = 0
            for position, word in enumerate(words, 1):
                last = self._extend(last, self.codes[word])
                self.states[last].ends.add((number, position))
        by_length = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in by_length:
            self.states[self.states[s].link].ends |= self.states[s].ends
        for number, (words, _) in enumerate(self.phrases):
            at = 0
            for word in words:
                at = self.states[at].next[self.codes[word]]
            self.states[at].phrases.append((len(words), number))
        self.single = np.array([self.codes[words[0]] for words, _ in self.phrases if len(words) == 1], np.int32)
        for s in reversed(by_length):
            self.states[s].phrases += self.states[self.states[s].link].phrases if self.states[s].link else []

    def _extend(self, last: int, code: int) -> int:
        states = self.states
        known = states[last].next.get(code)
        if known is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, code, known)
        states.append(State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at != -1 and code not in states[at].next:
            states[at].next[code] = new
            at = states[at].link
        if at == -1:
            states[new].link = 0
        else:
            found = states[at].next[code]
            states[new].link = found if states[found].length == states[at].length + 1 else self._split(at, code, found)
        return new

    def _split(self, at: int, code: int, found: int) -> int:
        """Give the strings of ``found`` that end a shorter match a state of their own."""
        states = self.states
        states.append(State(states[at].length + 1, states[found].link, dict(states[found].next), set(states[found].ends)))
        copy = len(states) - 1
        states[found].link = copy
        while at != -1 and states[at].next.get(code) == found:
            states[at].next[code] = copy
            at = states[at].link
        return copy

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases as (first word, phrase) and maximal matches as (end word, words, state)."""
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.int32, len(words))
        known = codes > 0
        beside = known.copy()
        beside[1:] &= known[:-1]
        beside[:-1] |= known[:-1] & known[1:]
        beside |= np.isin(codes, self.single)
        phrases, matches = [], []
        states, state, length, previous = self.states, 0, 0, -2
        for at, code in zip(np.flatnonzero(beside).tolist(), codes[beside].tolist()):
            if at != previous + 1 or code not in states[state].next:
                if length >= LEAST_MATCH:
                    matches.append((previous + 1, length, state))
                if at != previous + 1:
                    state = length = 0
                while state and code not in states[state].next:
                    state = states[state].link
                    length = states[state].length
            state = states[state].next.get(code, 0)
            length = length + 1 if state else 0
            phrases += [(at + 1 - size, phrase) for size, phrase in states[state].phrases if size <= length]
            previous = at
        if length >= LEAST_MATCH:
            matches.append((previous + 1, length, state))
        return phrases, matches

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float, bool]]:
        """Chains of matches with notices as (label, first word, end word, covered share of the notice, whether that names the licence)."""
        open_chains: dict[int, list[int]] = {}  # template: [first word, end word, end in template, words covered]
        done = []
        for end, length, state in matches:
            begins: dict[int, list[int]] = {}
            for template, position in self.states[state].ends:
                if template >= len(self.phrases):
                    begins.setdefault(template, []).append(position)
            for template, positions in begins.items():
                chain = open_chains.get(template)
                onward = [p for p in positions if chain and p > chain[2]]
                if chain and onward and end - length - chain[1] <= MOST_GAP:
                    position = min(onward)
                    chain[3] += min(length, position - chain[2])
                    chain[1:3] = end, position
                else:
                    if chain:
                        done.append((template, *chain))
                    open_chains[template] = [end - length, end, min(positions), length]
        done += [(template, *chain) for template, chain in open_chains.items()]
        spans = []
        for template, first, end, _, covered in done:
            words, label = self.templates[template]
            share = min(1.0, covered / len(words))
            spans.append((label, first, end, share, share >= (LEAST_COVER if len(words) >= LONG_NOTICE else 1.0)))
        return spans


SCAN_SCHEMA = ("doc_id bigint, n_words bigint, mentions array<struct<first_word: bigint, label: string>>,"
               " spans array<struct<label: string, first_word: bigint, end_word: bigint, covered: double, named: boolean>>")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """One row per input row: ``doc_id, n_words, mentions, spans``.

    ``mentions`` lists every place of a phrase with its label, ``spans`` every
    chained stretch of a notice with the share of the notice it covers, however
    small, and whether that is enough to name the licence.  Words are counted from 0.  Null and empty texts have no
    words and empty lists; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton(phrases, notices)
        schema = None
        for batch in batches:
            for part, texts in text_groups(batch):
                counts, mentions, spans = [], [], []
                for text in texts:
                    words = words_of(text)
                    found, matches = automaton.read(words)
                    counts.append(len(words))
                    mentions.append([{"first_word": first, "label": automaton.phrases[p][1]} for first, p in found])
                    spans.append([dict(zip(("label", "first_word", "end_word", "covered", "named"), s)) for s in automaton.spans(matches)])
                schema = schema or (pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string())])),
                                    pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64()), ("named", pa.bool_())])))
                yield pa.record_batch([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(mentions, schema[0]), pa.array(spans, schema[1])],
                                      names=["doc_id", "n_words", "mentions", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), text_of(docs).cast("binary").alias("text")).mapInArrow(run, SCAN_SCHEMA)
