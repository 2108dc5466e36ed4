"""Corpus operators against brute force on small, made-up rows with nulls, ties and repeated rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sparkrec.llm import components, exact_dedup, license_scan, line_dedup, packing, quality, sentence_pieces, sharding, simhash_dedup, topk_search, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, removed_lines string, size string"
PASSAGE = "the first line of a passage that several documents share\n" + "\n".join(f"and line {i} of it which follows everywhere and says a little more" for i in range(2, 6))


def made_up_texts():
    rng = random.Random(3)
    words = [a + b for a in "bcdfgklmnp" for b in ("an", "or", "it", "usk")]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + " end", "", None, None, " ", "  two  spaces ", "\ttab\n", "Ünï 漢字 \U0001F600 ▁mark", "word " * 20_000]
    return texts + [f"{texts[i]}\n{PASSAGE}\n{texts[i + 1]}" for i in range(5)]


@pytest.fixture(scope="module")
def rows():
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en", 1, "kept", "kept") for i, t in enumerate(made_up_texts())]
    return rows + [rows[2], rows[2], (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(empty):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    results = [exact_dedup.exact_duplicates(empty), sharding.assign_shards(empty, 4), simhash_dedup.near_duplicates(empty), line_dedup.remove_shared_passages(empty),
               license_scan.scan_licenses(empty), packing.pack_documents(empty, ranks), sentence_pieces.decode_ids(sentence_pieces.encode_texts(empty, model), model)]
    assert [r.count() for r in results] == [0] * len(results)


def test_exact_copies(docs, rows):
    bare = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = {}
    for row in rows:
        groups.setdefault(bare(row[1]), []).append((-len(row[1] or ""), row[0] is None, row[0]))
    expected = sorted((str(r[0]), str(min(groups[bare(r[1])])[2]), len(groups[bare(r[1])])) for r in rows)
    result = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in result) == expected
    assert sum(r.kept for r in result) == len(groups)


def test_shards_have_equal_counts_and_one_mixture(docs, rows):
    result = sharding.assign_shards(docs, 5, seed=1)
    counts = [r.n for r in result.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).filter("last = n - 1").collect()]
    assert len(counts) == 5 and max(counts) - min(counts) <= 1 and sum(counts) == len(rows)
    spread = result.groupBy("source").pivot("shard").count().fillna(0).collect()
    assert all(max(r[1:]) - min(r[1:]) <= 2 for r in spread)
    assert sorted(map(str, result.collect())) == sorted(map(str, sharding.assign_shards(docs.repartition(7), 5, seed=1).collect()))


def test_small_sources_spread_over_all_shards(spark):
    sources = F.when(F.col("id") < 300, F.concat(F.lit("site "), "id")).otherwise("large")
    table = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), sources.alias("source"))
    large = sharding.assign_shards(table, 10).filter("source = 'large'").groupBy("shard").count().collect()
    assert len(large) == 10 and all(50 <= r["count"] <= 90 for r in large)


def test_top_k_with_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 7)
    rng = np.random.default_rng(0)
    vectors = {i: [float(x) for x in rng.integers(-3, 3, 4) / 4] for i in range(90)}
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4), (None, [1.0] * 4), (203, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(5)
    result = topk_search.exact_top_k(table, table.filter("vec_id % 10 = 0"), 3).collect()
    score = lambda a, b: int(np.floor(256 * np.array(vectors[a])) @ np.floor(256 * np.array(vectors[b])))
    expected = [(q, rank, v, s) for q in range(0, 90, 10) for rank, (s, v) in enumerate(
        [(-s, v) for s, v in sorted((-score(q, v), v) for v in vectors if v != q)[:3]], 1)]
    assert sorted(map(tuple, result)) == expected


def test_piece_ids_equal_the_library(docs, rows):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    result = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, path), path).collect()
    expected = sorted(str((r[0], model.encode(r[1] or ""), model.decode(model.encode(r[1] or "")))) for r in rows)
    assert sorted(str((r.doc_id, r.ids, r.text)) for r in result) == expected


TABLES = {}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab1, .'s\n\t ▁é漢") | st.characters(exclude_categories=["Cs"]), max_size=25), min_size=1, max_size=4))
def test_chunk_tables_equal_whole_texts(texts):
    if not TABLES:
        TABLES["piece"] = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
        TABLES["bytes"] = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
        TABLES["tables"] = sentence_pieces.word_table(TABLES["piece"]), packing.word_table(packing.byte_tokenizer(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")))
    for table, expected in zip(TABLES["tables"], ([TABLES["piece"].encode(t) for t in texts], [TABLES["bytes"].encode(t, add_special_tokens=False).ids for t in texts])):
        ids, sizes = table.ids_of(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_added_tokens_in_a_text_are_single_ids():
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    table = packing.word_table(packing.byte_tokenizer(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")))
    end = "<|endoftext|>"
    texts = [end, f"one{end}two", f"one {end} two", f"one  {end}\n{end} ", f"{end}{end} <|endof text|>"]
    ids, sizes = table.ids_of(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes[0] == 1


def test_packed_pieces_rebuild_every_document(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), 64).collect()
    by_doc, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = by_doc.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.length * 4 == len(p.ids)
        ids += np.frombuffer(p.ids, "<u4").tolist()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) == 64
    assert by_doc == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows if r[0] is not None}


def test_packing_does_not_depend_on_how_the_input_is_stored(docs, monkeypatch):
    monkeypatch.setattr(packing, "BORDER_SAMPLE", 3)
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    known = docs.filter("doc_id is not null")
    packed = [sorted(map(str, packing.pack_documents(known.repartition(n), ranks, 64).collect())) for n in (1, 6)]
    assert packed[0] == packed[1]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_fingerprint_follows_the_majority_of_shingle_hashes():
    words = "A rose is a rose is a rose".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(b"A rose is\na rose  is a rose") & (1 << 64) - 1 == expected
    assert simhash_dedup.fingerprint(b" \n") == 0


@pytest.mark.parametrize("paired", [64, 2])
def test_close_fingerprints_stay_connected(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash_dedup, "PAIRED_BUCKET", paired)
    rng = random.Random(1)
    prints = set()
    for _ in range(25):
        at = rng.getrandbits(64)
        for _ in range(8):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                at ^= 1 << bit
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    root = {p: p for p in prints}
    find = lambda x: x if root[x] == x else find(root[x])
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    links = simhash_dedup.close_pairs(spark.createDataFrame([(signed(p),) for p in prints], "print long"))
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    same = lambda a, b: found.get(signed(a), signed(a)) == found.get(signed(b), signed(b))
    assert all(same(a, b) == (find(a) == find(b)) for a in prints for b in prints)


def test_near_duplicate_groups_keep_one_row(docs):
    groups = simhash_dedup.near_duplicates(docs)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("component_id").distinct().count()


def test_shared_passages_go_from_later_documents(docs, rows):
    result = line_dedup.remove_shared_passages(docs)
    assert result.columns == [c for c in docs.columns if c != "removed_lines"] + ["removed_lines"]
    with_passage = sorted((r.doc_id, r.text) for r in result.collect() if r.doc_id is not None and r.doc_id >= len(made_up_texts()) - 5)
    assert PASSAGE in with_passage[0][1]
    assert all(PASSAGE.split("\n")[0] not in text and text for _, text in with_passage[1:])
    assert result.filter("text is null").count() == docs.filter("text is null").count()


def test_a_shared_line_of_over_fifty_words_is_a_passage(spark):
    line = lambda words: " ".join(["tree"] * (words - 1) + ["end"])
    texts = [f"{i} before\n{line(51)}\n{i} between\n{line(50)}\n{i} after" for i in range(2)]
    result = line_dedup.remove_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in result] == [texts[0], texts[1].replace(line(51) + "\n", "")]


def test_a_shared_passage_of_short_lines_goes_as_a_whole(spark):
    menu = [f"item {i}" for i in range(30)] + ["", "a", "b"]
    texts = ["\n".join([f"{i} before", *menu, f"{i} after"]) for i in range(2)] + ["item 3\nitem 4\nother"]
    result = line_dedup.remove_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in result] == [texts[0], "1 before\n\n1 after", texts[2]]


def test_passages_equal_a_brute_force_search(spark):
    rng = random.Random(11)
    line = lambda: " ".join(rng.choices(["river", "stone", "a", "of", "cloud", "grass", "light"], k=rng.randint(1, 30)))
    pool = [line() for _ in range(40)]
    texts = []
    for i in range(60):
        lines = [f"{i} {line()}" if rng.random() < 0.4 else "" for _ in range(rng.randint(0, 4))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(pool))
            lines += pool[at:at + rng.randint(1, 8)] + [f"{i} own {line()}"] * rng.randint(0, 1)
        texts.append("\n".join(lines))
    result = line_dedup.remove_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()

    def kept(number):
        lines = texts[number].split("\n")
        filled = [i for i, l in enumerate(lines) if l.strip()]
        earlier = [[l for l in t.split("\n") if l.strip()] for t in texts[:number]]
        gone = set()
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                part = [lines[i] for i in filled[a:b + 1]]
                proven = sum(map(len, part)) >= line_dedup.WINDOW_CHARS and b > a or len(part) == 1 and len(part[0].split()) > 50
                if proven and any(part == e[i:i + len(part)] for e in earlier for i in range(len(e))):
                    gone.update(range(a, b + 1))
        out, run = set(), []
        for at in range(len(filled) + 1):
            if at in gone:
                run.append(at)
                continue
            if sum(len(lines[filled[i]].split()) for i in run) > 50:
                out.update(filled[i] for i in run)
            run = []
        return "\n".join(l for i, l in enumerate(lines) if i not in out)

    assert {r.doc_id: r.text for r in result} == {i: kept(i) for i in range(len(texts))}


def test_short_dialogue_that_documents_share_stays(spark):
    # Made-up dialogue.
    talk = '"Where are you going?" she asked.\n"Home," he said.'
    texts = [f"{i} before\n{talk}\n{i} after" for i in range(2)]
    result = line_dedup.remove_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in result] == texts


def test_similar_names_of_other_licenses_get_no_label(spark):
    texts = ["GNU Affero General Public License", "the general public license of Norway", "Licensed under CC BY-NC-ND 4.0"]
    texts += [" ".join(license_scan.NOTICES[label]) for label in ("apache", "mit", "bsd", "lgpl", "agpl", "gpl")]
    result = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [sorted({s.label for s in r.spans if s.named}) for r in result] == [[], [], [], ["apache"], ["mit"], ["bsd"], ["lgpl"], ["agpl"], ["gpl"]]
    single = license_scan.scan_licenses(spark.createDataFrame([(1, "the unlicense applies")], "doc_id long, text string"), {"unlicense": "free"}, {}).first()
    assert [(m.first_word, m.label) for m in single.mentions] == [(1, "free")]


def test_license_mentions_and_notices(spark):
    notice = license_scan.NOTICES["mit"][0].replace("free of charge", "free of any charge")
    texts = ["Under the MIT  license; CC-BY, mit license", f"x {notice} y", "the license of this", None]
    result = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(m.first_word, m.label) for m in result[0].mentions] == [(2, "mit"), (4, "cc-by"), (6, "mit")]
    best = max(result[1].spans, key=lambda s: s.covered)
    assert best.label == "mit" and best.covered > 0.9 and not result[1].mentions
    assert not result[2].spans and result[3].n_words == 0


def test_toxicity_is_learned_from_positive_and_unlabelled_text():
    rng = random.Random(5)
    # Made-up insults mark the toxic texts.
    text = lambda toxic: " ".join(rng.choices(["calm", "river", "stone", "cloud", "light", "grass"], k=12) + ["vexling"] * (2 * toxic))
    truth = [i % 5 == 0 for i in range(600)]
    parts = [toxicity.text_features(text(t)) for t in truth]
    known = np.array([1 if t and i % 2 else 0 for i, t in enumerate(truth)])
    model = toxicity.fit_positive_unlabelled(known, np.concatenate(parts), np.ones(sum(map(len, parts))), np.array([len(p) for p in parts]), 0.2)
    scores = [model.weights[toxicity.text_features(text(t))].sum() + model.bias > 0 for t in truth]
    assert np.mean(np.array(scores) == truth) > 0.95


def test_grades_are_ordered():
    rng = random.Random(6)
    grade = [i % 3 for i in range(600)]
    parts = [quality.text_features(" ".join("word" if rng.random() < 0.2 + 0.3 * g else "###" + str(i) for i in range(40))) for g in grade]
    model = quality.fit_cumulative_link(np.array(grade), np.concatenate(parts), np.ones(sum(map(len, parts))), np.array([len(p) for p in parts]))
    above = model.above(np.array([model.weights[p].mean() for p in parts]))
    expected = above.sum(axis=1)
    assert model.thresholds[0] < model.thresholds[1] and (above[:, 0] >= above[:, 1]).all()
    assert np.mean(np.rint(expected) == grade) > 0.85


def test_grades_are_learned_from_ordinary_words():
    rng = random.Random(7)
    # Made-up advertising of the same letter case and signs as the other texts.
    vocabulary = [["offer", "cheap", "order", "today"], ["river", "stone", "cloud", "grass"]]
    grade = [i % 2 for i in range(200)]
    parts = [quality.text_features(" ".join(rng.choice(vocabulary[g]) if i % 2 else "the" for i in range(20))) for g in grade]
    model = quality.fit_cumulative_link(np.array(grade), np.concatenate(parts), np.ones(sum(map(len, parts))), np.array([len(p) for p in parts]))
    above = model.above(np.array([model.weights[p].mean() for p in parts]))[:, 0]
    assert np.mean((above > 0.5) == np.array(grade)) > 0.95


def test_pipeline_on_odd_tables(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{odd}/documents.parquet").count()


def test_toxicity_ignores_labels_of_absent_documents(spark):
    """After a filter, the toxic share comes from the documents that are left."""
    rng = random.Random(5)
    # Made-up insults mark the toxic texts.
    text = lambda toxic: " ".join(rng.choices(["calm", "river", "stone", "cloud", "light", "grass"], k=12) + ["vexling"] * (2 * toxic))
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    dropped = spark.createDataFrame([(i, 0) for i in range(400, 6000)], "doc_id long, toxic int")
    alone, among = (toxicity.train_toxicity(docs, known) for known in (labels, labels.unionByName(dropped)))
    assert among.bias == pytest.approx(alone.bias) and np.allclose(among.weights, alone.weights)
