"""Ranked search, fill-in-the-middle examples and shingle similarity against brute force on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkrec.llm import fill_middle, lexical_search, minmax_dedup

SCHEMA = "doc_id long, text string, n string, hash string, node string, terms string, size string"
WORDS = [a + b for a in "bcdfgklm" for b in ("an", "or", "it", "usk", "É")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(60)]
    for _ in range(60):  # near copies of all degrees
        words = rng.choice(texts[:10]).split(" ")
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    return texts + [None, "", " \n", "\x0b x y \t", "Ban", "ban", "a <S> mark", "<", "漢字 \U0001F600\x1f,\nend ", "word " * 30_000, texts[0].upper(), texts[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4]), (None, None)]
    return spark.createDataFrame([r + ("kept",) * 5 for r in rows], SCHEMA).repartition(5)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_examples_follow_the_rule_and_give_the_text_back(docs, texts):
    examples = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert len(examples) == docs.count() and {e.form for e in examples} == {"plain", "psm", "spm"}
    for e in examples:
        if e.doc_id is None:
            continue
        text = texts[e.doc_id] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{e.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            expected = "plain", text
        elif h[3] % 100 < 80:
            expected = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            expected = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (e.n, e.form, e.output, e.back) == (len(units), *expected, text)


@pytest.mark.parametrize("queries, cells", [(512, 8_000_000), (3, 600)])
def test_search_equals_brute_force(spark, docs, monkeypatch, queries, cells):
    monkeypatch.setattr(lexical_search, "PASS_QUERIES", queries)
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", cells)
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 12)))) for i in range(20)] + [(20, None), (21, ""), (22, "unknown"), (None, "ban"), (0, None)][:4]
    items.append(items[1])
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), 7).collect()

    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect() if terms(r.text)]
    total, spread = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    expected = []
    for item, text in {i for i in items if i[0] is not None}:
        scores = []
        for doc, counts in held:
            length = 75 + 25 * counts.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * spread[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * length)) for t in terms(text))
            scores.append((-score, doc is None, doc or 0))
        expected += [(item, rank, None if missing else doc, -s) for rank, (s, missing, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:7], 1)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_similar_documents_equal_brute_force(docs):
    rows = [(r.doc_id, lower(r.text)) for r in docs.collect()]
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    sets = [set(zip(w, w[1:])) if len(w) > 1 else set(w) for w in (split(text) for _, text in rows)]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), math.inf), math.inf if doc is None else doc)
    known = lambda x: None if x == math.inf else x
    expected = [(doc, len(sets[i]), known(least[find(i)]), doc == known(least[find(i)])) for i, (doc, _) in enumerate(rows)]
    assert sorted(map(str, map(tuple, minmax_dedup.similar_documents(docs).collect()))) == sorted(map(str, expected))


def test_empty_tables(spark, docs):
    empty, items = docs.limit(0), spark.createDataFrame([(1, "ban")], "item_id long, text string")
    results = [fill_middle.fill_in_middle(empty), minmax_dedup.similar_documents(empty), lexical_search.search(empty, items), lexical_search.search(docs, items.limit(0))]
    assert [r.count() for r in results] == [0] * 4
