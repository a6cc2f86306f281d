"""Corpus operators against plain-Python versions on small, odd tables. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stancekit.llm import (
    decontamination, language_model, licenses, line_dedup, near_dedup, packing, quality_model, quality_rules,
    repeated_text, token_files,
)
from stancekit.llm.perfect_hash import PerfectHash
from stancekit.llm.token_ids import tokenizer_path

SCHEMA = "doc_id long, text string, n_lines string, labels string, score string"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def odd_texts() -> list[str | None]:
    rnd = random.Random(8)
    vocabulary = ["tree", "Stone", "río", "œuvre", "漢字", "it's", "x1", "--", "mit", "license", "under", "the"]
    shared = "this long passage of plain words stands in several of the texts and is longer than a hundred bytes in all"
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randrange(1, 60))) for _ in range(30)]
    texts += [f"start {i} {shared} end {i}\n  Menu LINE \nlast" for i in range(12)]
    texts += ["one <|endoftext|> two", "<|startoftext|>été<|endoftext|><|endoftext|>"]
    texts += [None, "", "\n\n", " \t ", "a " * 3000, "released under the MIT License.", "é" * 150, "é" * 150]
    return texts + texts[:3]


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_shared_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    found = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} - {""})
    want = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if found[key(x)] < 10]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert by_id(line_dedup.drop_shared_lines(docs), "text", "n_lines", "n_dropped") == want
    assert sum(w[2] for w in want.values()) == 24


def test_repeated_text(docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        body, gone = (t or "").encode(), set()
        for p in range(len(body) - 99):
            gone |= set(range(p, p + 100)) if body[p : p + 100] in seen else set()
            seen.add(body[p : p + 100])
        want[i] = (bytes(b for p, b in enumerate(body) if p not in gone), len(body), len(gone),
                   sum(p - 1 not in gone for p in gone))
    got = by_id(repeated_text.drop_repeated_text(docs), "kept", "n_bytes", "n_removed", "n_spans")
    assert {k: (bytes(v[0]), *v[1:]) for k, v in got.items()} == want


def test_language_scores(docs, texts):
    words = {i: ["<s>", *WORD.findall((t or "").translate(LOWER))] for i, t in enumerate(texts)}
    single = Counter(w for v in words.values() if len(v) > 1 for w in v)
    pairs = Counter(p for v in words.values() for p in zip(v, v[1:]))
    total = sum(len(v) - 1 for v in words.values())
    got = by_id(language_model.score_texts(docs), "n_words", "log_score")
    for i, v in words.items():
        want = sum(math.log(pairs[p] / single[p[0]] if pairs[p] > 1 else 0.4 * single[p[1]] / total) for p in zip(v, v[1:]))
        assert got[i][0] == len(v) - 1 and got[i][1] == pytest.approx(want)


def test_licences(docs, texts):
    got = by_id(licenses.label_licenses(docs), "n_base", "base_labels", "score")
    phrase = "under the mit license".split()
    for i, t in enumerate(texts):
        words = WORD.findall((t or "").translate(LOWER))
        places = sum(words[p : p + 4] == phrase for p in range(len(words)))
        assert got[i][:2] == (places, "mit" if places else "")
        assert 0 <= got[i][2] <= 1


def test_changed_notice_is_still_found(spark):
    notice = dict(reversed(licenses.NOTICES))["bsd"].replace("binary", "object").replace("permitted", "allowed")
    docs = spark.createDataFrame([(1, "Some words first. " + notice)], "doc_id long, text string")
    assert licenses.label_licenses(docs).first()["labels"] == "bsd"


def test_licences_that_differ_in_one_word(spark):
    long = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
            "License as published by the Free Software Foundation; either version {} of the License, or any later version.")
    creative = "This work is licensed under a Creative Commons {} International License."
    cases = [("Licensed under the GNU General Public License version 2", "gpl-2"),
             ("Licensed under the GNU General Public License, version 3.", "gpl-3"),
             ("Licensed under the GNU Lesser General Public License version 3", "lgpl-3"),
             (long.format("General", 2), "gpl-2"), (long.format("General", 3), "gpl-3"),
             (long.format("Lesser General", 2.1), "lgpl-2"), (long.format("Library General", 2), "lgpl-2"),
             (long.format("Affero General", 3), "agpl-3"), (long.replace("program", "library").format("General", 3), "gpl-3"),
             (creative.format("Attribution 4.0"), "cc-by"),
             (creative.format("Attribution-ShareAlike 4.0"), "cc-by-sa"),
             (creative.format("Attribution-NonCommercial 4.0"), "cc-by-nc"),
             (creative.format("Attribution-NonCommercial-ShareAlike 4.0"), "cc-by-nc-sa"),
             (long.format("General", 2) + " " + long.format("General", 3), "gpl-2,gpl-3")]
    docs = spark.createDataFrame([(i, f"Some words first. {t} More.") for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    assert by_id(licenses.label_licenses(docs), "labels") == {i: (label,) for i, (_, label) in enumerate(cases)}


def test_quality_rules(docs, texts):
    judged = by_id(quality_rules.judge_documents(docs), "rejected_by", "text")
    assert len(judged) == len(texts)
    assert judged[texts.index(None)][0] == "few_words"
    assert judged[texts.index("a " * 3000)][0] == "repeated_runs"
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {i for i, (why, _) in judged.items() if why is None} and kept


def test_acronym_in_other_scripts_is_not_shouting(spark):
    rows = [(i, " ".join(f"{a}{b}" for a in letters for b in letters) + " NATO")
            for i, letters in enumerate(["абвгдежз", "αβγδεζηθ", "ابتثجحخد", "가나다라마바사아", "ABCDEFGH", "АБВГДЕЖЗ", "ÀÉÎÕÜÇÑØ"])]
    judged = by_id(quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")), "rejected_by")
    assert judged == {i: (None if i < 4 else "shouting",) for i in range(7)}


def test_token_files_round_trip(spark, docs, texts, tmp_out):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, tmp_out + "/ids", path)
    got = by_id(token_files.read_token_files(spark, tmp_out + "/ids"), "start", "ids")
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END]
        assert (got[i][0], bytes(got[i][1])) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_tell_unknown_keys(spark, tmp_out):
    docs = spark.createDataFrame([(i * 7, f"text {i}") for i in range(50)] + [(None, "no id"), (7, "again")],
                                 "doc_id long, text string").coalesce(1)
    names = token_files.write_token_files(docs, tmp_out + "/ids", tokenizer_path("byte_bpe_50k.json")).collect()
    shards = [token_files.Shard(tmp_out + "/ids", r["name"]) for r in names]
    assert sum((s.positions(np.arange(400)) >= 0).sum() for s in shards) == 50
    assert token_files.read_token_files(spark, tmp_out + "/ids").count() == 52


def test_packing(docs, texts):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=64, open_sequences=4).collect()
    tokenizer, whole, sequences = Tokenizer.from_file(path), {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(whole.get(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"]
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + bytes(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END]
        assert whole[i] == np.array(ids, "<u4").tobytes()
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_near_copies(spark):
    rnd = random.Random(2)
    base = [f"w{rnd.randrange(10**6)}" for _ in range(200)]
    rows = [(i, " ".join(base[:k] + [f"edit{i}"] + base[k + 1 :])) for i, k in enumerate(range(20, 180, 8))]
    rows += [(100 + i, " ".join(base).upper()) for i in range(30)]
    rows += [(200 + i, " ".join(f"z{rnd.randrange(10**6)}" for _ in range(100))) for i in range(10)] + [(300, None), (301, ""), (302, "ab")]
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)), "group_id")
    want = {i: 0 for i in [*range(20), *range(100, 130)]} | {i: i for i in range(200, 210)} | {300: 300, 301: 300, 302: 302}
    assert {k: v[0] for k, v in got.items()} == want


def test_texts_without_candidates_are_left_out_before_any_join(spark):
    for kind in ("long", "string"):
        docs = spark.range(20000).select(F.col("id").cast(kind).alias("id"), F.lit("text").alias("text"))
        ids = docs.select("id").filter("cast(id as long) % 10 = 3")
        kept = near_dedup.marked_only(docs, ids)
        assert kept.join(ids, "id").count() == 2000 and kept.count() < 2100
        assert near_dedup.marked_only(docs, ids.limit(0)).count() == 0


def test_shingles_do_not_depend_on_neighbours():
    text = " ".join(f"word{i}" for i in range(50))
    seen = set()
    for others in (0, 1, 300, 5000):
        data = (text + " x" * others).encode()
        ends = np.concatenate([[0], len(text) + 2 * np.arange(others + 1)])
        row, shingles, _, digests = near_dedup.row_shingles(np.frombuffer(data, np.uint8), ends)
        seen.add((shingles[row == 0].tobytes(), int(digests[0][0])))
    assert len(seen) == 1


def test_benchmark_leaks(spark):
    rnd = random.Random(6)
    text = lambda n: " ".join(f"q{rnd.randrange(3000)}" for _ in range(n))
    items = [(f"i{i}", text(30)) for i in range(20)] + [("short", "q1 q2"), ("none", None)]
    rows = [(i, text(300)) for i in range(60)] + [(100 + i, f"{text(90 + i)} {items[i][1].upper()} {text(50)}") for i in range(20)]
    docs = spark.createDataFrame(rows + [(200, None), (201, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(100 + i, f"i{i}") for i in range(20)}
    assert decontamination.drop_leaks(docs, benchmark).count() == 62
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leak_that_a_third_of_the_documents_hold(spark):
    rnd = random.Random(9)
    text = lambda n: " ".join(f"q{rnd.randrange(3000)}" for _ in range(n))
    passage = " ".join(f"leaked{i}" for i in range(30))
    rows = [(i, f"{text(80)} {passage} {text(80)}" if i % 3 == 0 else text(190)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([("hot", passage), ("other", text(30))], "item_id string, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, "hot") for i in range(0, 150, 3)}


def test_leak_with_other_names_is_found(spark):
    rnd = random.Random(4)
    text = lambda n: [f"q{rnd.randrange(200)}" for _ in range(n)]
    items = [text(24) for _ in range(40)]
    for i, words in enumerate(items):
        for k in range(6):
            words.insert(5 * k, f"name{i}x{k}")
    rows = [(i, " ".join(text(90 + i % 8) + [w.replace("name", "other") for w in words] + text(60))) for i, words in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(40)}


def test_leak_with_three_words_in_ten_changed_is_found(spark):
    rnd = random.Random(12)
    text = lambda n: [f"q{rnd.randrange(800)}" for _ in range(n)]
    items = [text(20 + i % 30) for i in range(60)]
    rows = []
    for i, words in enumerate(items):
        changed = set(rnd.sample(range(len(words)), 3 * len(words) // 10))
        rows.append((i, " ".join(text(50 + i % 8) + [f"new{k}" if k in changed else w for k, w in enumerate(words)] + text(40))))
    rows += [(100 + i, " ".join(text(150))) for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == {(i, i) for i in range(60)}


def test_short_items_match_word_for_word(spark, monkeypatch):
    items = [("a", "Name the largest moon of Saturn."), ("b", "name the largest MOON of saturn"), ("c", "Paris"), ("d", "in the year 1905"),
             ("e", ""), ("f", None)]
    docs = [(1, "Question: name the largest moon, of Saturn! And name the largest moon of Saturn"), (2, "name the largest moon of Jupiter"),
            (3, "Paris"), (4, "Paris in the year"), (5, "1905 was good"), (6, "It was in the year 1905."), (7, None), (8, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {(1, "a", 1.0, 1), (1, "b", 1.0, 1), (3, "c", 1.0, 0), (6, "d", 1.0, 2)}
    assert {tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()} == want
    monkeypatch.setattr(decontamination, "ITEM_BLOCK", 1)
    monkeypatch.setattr(decontamination, "BLOCKS_A_SCAN", 4)
    assert {tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()} == want


def test_quality_model_learns(spark):
    rnd = random.Random(1)
    good = lambda: " ".join(rnd.choice("river stone tree cloud hill".split()) for _ in range(40))
    bad = lambda: " ".join(rnd.choice("river*** stone%% BUY!! tree$$".split()) for _ in range(40))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(200)] + [(900, None, 1), (901, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_model.fit_quality_model(labelled)
    fresh = spark.createDataFrame([(i, good() if i % 2 else bad()) for i in range(40)] + [(100, None)], "doc_id long, text string")
    got = by_id(quality_model.score_quality(fresh, model), "predicted", "score")
    assert all(got[i][0] == i % 2 for i in range(40)) and 0 <= got[100][1] <= 1


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 20000, np.uint64))
    made = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(made.index(keys)) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).index(keys)) == len(keys)


def test_empty_tables(spark, tmp_out):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, tmp_out + "/ids", path)
    for made in (line_dedup.drop_shared_lines(docs), repeated_text.drop_repeated_text(docs), language_model.score_texts(docs),
                 licenses.label_licenses(docs), quality_rules.judge_documents(docs), packing.pack_documents(docs, path),
                 near_dedup.near_duplicates(docs), token_files.read_token_files(spark, tmp_out + "/ids")):
        assert made.count() == 0


def test_lines_whose_hashes_agree_in_one_half(spark):
    counts = spark.createDataFrame([(7, 1, 12), (7, 2, 3), (7, 3, 30), (8, 1, 10)], "low long, high long, documents long")
    row = line_dedup.build_index(counts, 1).first()
    others = np.frombuffer(row["others"], np.uint64).reshape(-1, 3)
    assert len(others) == 2 and set(np.frombuffer(row["prints"], np.uint64)) | set(others[:, 1]) == {1, 2, 3}


def test_shard_of_a_frequent_line_has_more_parts(spark):
    counts = spark.createDataFrame([(2, 1, 50_000_000), (5, 1, 10)], "low long, high long, documents long")
    assert {r["shard"]: r["parts"] for r in line_dedup.build_index(counts, 2).collect()} == {0: 51, 1: 8}


def test_lines_listed_beside_the_perfect_hash_are_found(spark, docs, monkeypatch):
    want = by_id(line_dedup.drop_shared_lines(docs), "text", "n_dropped")

    def all_beside(counts, shards):
        rows = [[r["low"] % 2**64, r["high"] % 2**64, r["documents"]] for r in counts.collect()]
        slots = PerfectHash.build(np.array([1], np.uint64)).to_bytes()
        return spark.createDataFrame([(0, 8, slots, bytes(8), bytes(4), np.array(rows, np.uint64).tobytes())],
                                     "shard int, parts int, slots binary, prints binary, documents binary, others binary")

    monkeypatch.setattr(line_dedup, "build_index", all_beside)
    assert by_id(line_dedup.drop_shared_lines(docs), "text", "n_dropped") == want


def test_columns_with_clashing_names(spark):
    names = ["shared_in", "shared_keys", "copy_id", "leak_id", "repeats_in", "repeat_runs", "n_lines"]
    rows = [(i, "menu\nsome words " + str(i), *range(7)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    benchmark = spark.createDataFrame([("a", "nothing of this kind")], "item_id string, text string")
    for made in (line_dedup.drop_shared_lines(docs, counts=False), near_dedup.keep_one_of_each(docs),
                 decontamination.drop_leaks(docs, benchmark), repeated_text.drop_repeated_text(docs)):
        assert {tuple(r[n] for n in names) for r in made.collect()} == {tuple(range(7))}
