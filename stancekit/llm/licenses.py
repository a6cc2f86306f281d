"""Finds software and content licences quoted in texts.

The words of all licence templates form one generalised suffix automaton. A
text streams through it word by word, which gives, for each position, the
longest run of words ending there that some template holds. Long runs are then
chained in order, so a notice with changed or missing words still counts, and
each template is scored by the share of its words that the best chain covers.
Some licences differ in one telling word, such as a version or "lesser"; a
notice gets a label only when it has the same telling words as the template.

Words are runs of letters and digits; A-Z count as a-z. Only places where
three words in a row occur in a template can start a match, and numpy finds
those for whole batches, so the automaton steps over few of the words. NULL
and empty texts have no words and no licences. Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm import text as tx

# Short phrases that name a licence by themselves.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]

GNU = [("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("lgpl-2", "lesser general", "2 1"),
       ("lgpl-2", "library general", "2"), ("lgpl-3", "lesser general", "3"), ("agpl-3", "affero general", "3")]
CREATIVE_COMMONS = [
    ("cc-by", "attribution"), ("cc-by-sa", "attribution sharealike"), ("cc-by-nd", "attribution noderivatives"),
    ("cc-by-nc", "attribution noncommercial"), ("cc-by-nc-sa", "attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "attribution noncommercial noderivatives")]

# Opening words of common licence notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                 "with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    *[(label, f"licensed under the gnu {name} public license version {version}") for label, name, version in GNU],
    *[(label, "this program is free software you can redistribute it and or modify it under the terms of the gnu "
              f"{name} public license as published by the free software foundation either version {version} of the license")
      for label, name, version in GNU],
    *[(label, f"this work is licensed under a creative commons {name} 4 0 international license")
      for label, name in CREATIVE_COMMONS],
]

# Words that tell licences of one family apart, with what they stand for; "gnu library" is an older name of "gnu lesser".
VERSIONS = {"2": "2", "3": "3"}
GNU_WORDS = VERSIONS | {"lesser": "lesser", "gnu library": "lesser", "affero": "affero"}
TELLING = {
    "apache": VERSIONS, "mpl": VERSIONS, "gpl": GNU_WORDS, "lgpl": GNU_WORDS, "agpl": GNU_WORDS,
    "cc": {"noncommercial": "nc", "commercial": "nc", "sharealike": "sa", "alike": "sa", "noderivatives": "nd",
           "noderivs": "nd", "derivatives": "nd", "derivs": "nd"},
}

SEED_WORDS = 3      # length of the shortest phrase
CHAIN_WORDS = 4     # shortest run that a chain takes
CHAIN_GAP = 8       # most text words between two runs of a chain
COVERED = 0.8       # share of a notice that makes its label


class SuffixAutomaton:
    """All runs of words of several templates, with the templates and positions where each ends."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for number, words in enumerate(templates):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, i + 1))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state``'s run plus ``word``, parted from longer runs if need be."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        part = self._add(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = part
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def step(self, state: int, size: int, word: int) -> tuple[int, int]:
        """Read one word: the state and length of the longest run that now ends here."""
        while state and word not in self.next[state]:
            state = self.link[state]
            size = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], size + 1
        return 0, 0


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return tx.lower_words(data, np.array([0, len(data)]))[0]


class Scanner:
    """The automaton over hashed words, and what its templates stand for."""

    def __init__(self):
        entries = [*PHRASES, *NOTICES]
        words = word_hashes(" ".join(text for _, text in entries))
        sizes = [len(text.split()) for _, text in entries]
        self.words, ids = np.unique(words, return_inverse=True)
        cuts = np.cumsum(sizes)
        templates = [part.tolist() for part in np.split(ids, cuts[:-1])]
        self.labels, self.sizes = [label for label, _ in entries], sizes
        self.automaton = SuffixAutomaton(templates)
        families = {name: {tuple(word_hashes(word).tolist()): sense for word, sense in senses.items()}
                    for name, senses in TELLING.items()}
        self.telling = [families.get(label.split("-")[0], {}) for label in self.labels]
        self.told = [self.senses(t, word_hashes(text)) for t, (_, text) in enumerate(entries)]
        bounds = np.concatenate([[0], cuts])
        self.seeds = np.unique(tx.shingles(words, bounds, SEED_WORDS)[0])
        # Phrases that end where a state's runs end, with their lengths; shorter runs hang on the links.
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.automaton.link]
        for state in sorted(range(1, len(self.phrases)), key=lambda s: self.automaton.length[s]):
            own = [(t, sizes[t]) for t in range(len(PHRASES)) if (t, sizes[t]) in self.automaton.ends[state]
                   and self.automaton.length[self.automaton.link[state]] < sizes[t] <= self.automaton.length[state]]
            self.phrases[state] = own + self.phrases[self.automaton.link[state]]

    def scan(self, words: list[int], first: int, found: dict) -> None:
        """Stream one stretch of words, adding phrase places and long runs to ``found``."""
        state = size = 0
        for i, word in enumerate([*words, -1]):
            before, length = state, size
            state, size = self.automaton.step(state, size, word)
            if size <= length and length >= CHAIN_WORDS:
                found["runs"].append((first + i - length, first + i, before))
            if size >= SEED_WORDS:
                for template, words_long in self.phrases[state]:
                    if size >= words_long:
                        found["places"].append((first + i + 1 - words_long, template))

    def senses(self, template: int, words: np.ndarray) -> set[str]:
        """What the telling words among some words stand for, in the family of a template's licence."""
        telling, plain = self.telling[template], words.tolist()
        return {telling[key] for key in [*zip(plain), *zip(plain, plain[1:])] if key in telling} if telling else set()

    def covered(self, runs: list[tuple[int, int, int]], words: np.ndarray) -> tuple[dict[int, float], set[str]]:
        """Per template, the largest share of its words that a chain of runs covers; and the labels of quoted notices."""
        best: dict[int, int] = {}
        named: set[str] = set()
        chains: dict[int, tuple[int, int, int, int]] = {}
        for start, end, state in runs:
            for template in {t for t, _ in self.automaton.ends[state]}:
                text_end, template_end, total, origin = chains.get(template, (-CHAIN_GAP - 1, 0, 0, 0))
                places = sorted(e for t, e in self.automaton.ends[state] if t == template)
                after = [e for e in places if e - (end - start) >= template_end - max(0, text_end - start)]
                if start - text_end > CHAIN_GAP or not after:
                    after, text_end, total = places, start, 0
                    origin = max(0, end - places[0])
                total += end - max(start, text_end)
                chains[template] = (end, after[0], total, origin)
                best[template] = max(best.get(template, 0), total)
                size = self.sizes[template]
                if total >= COVERED * size and self.told[template] == self.senses(
                        template, words[origin : end + size - after[0]]):
                    named.add(self.labels[template])
        return {t: min(1.0, n / self.sizes[t]) for t, n in best.items()}, named


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    return Scanner()


RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("first_span_word", T.LongType()),
    T.StructField("last_span_word", T.LongType())])


@F.arrow_udf(RESULT)
def find_licenses(text: pa.Array) -> pa.Array:
    """Licence phrases and notices of each text."""
    scan, out = scanner(), []
    for lo, hi, data, offsets in tx.chunks(text):
        words, bounds = tx.lower_words(data, offsets)
        found: dict[int, dict] = {}
        if len(words) >= SEED_WORDS:
            grams, at = tx.shingles(words, bounds, SEED_WORDS)
            spot = np.minimum(np.searchsorted(scan.seeds, grams), len(scan.seeds) - 1)
            hit = np.flatnonzero(scan.seeds[spot] == grams)
            rows = np.searchsorted(at, hit, side="right") - 1
            starts = hit - at[rows] + bounds[rows]
            cut = np.flatnonzero((np.diff(starts) >= SEED_WORDS) | (np.diff(rows) > 0)) + 1
            for part in np.split(np.arange(len(hit)), cut) if len(hit) else []:
                row, start, end = rows[part[0]], starts[part[0]], starts[part[-1]] + SEED_WORDS
                ids = np.searchsorted(scan.words, words[start:end])
                scan.scan(ids.tolist(), int(start - bounds[row]), found.setdefault(int(row), {"places": [], "runs": []}))
        for row, n_words in enumerate(np.diff(bounds).tolist()):
            seen = found.get(row, {"places": [], "runs": []})
            covered, noticed = scan.covered(seen["runs"], words[bounds[row] : bounds[row + 1]])
            places = [start for start, _ in seen["places"]]
            base = {scan.labels[t] for _, t in seen["places"]}
            named = base | noticed
            runs = seen["runs"] if named else []
            out.append((n_words, len(places), min(places, default=None), max(places, default=None),
                        ",".join(sorted(base)), ",".join(sorted(named)),
                        1.0 if base else float(max(covered.values(), default=0.0)),
                        min((r[0] for r in runs), default=None), max((r[1] for r in runs), default=None)))
    return pa.StructArray.from_arrays(
        [pa.array([r[i] for r in out], k) for i, k in enumerate(
            [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()] + [pa.int64()] * 2)], [f.name for f in RESULT])


def label_licenses(docs: DataFrame) -> DataFrame:
    """All documents with the licences they quote; results replace columns of the same names."""
    return tx.with_fields(docs, find_licenses(tx.input_text(docs)), [f.name for f in RESULT])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return label_licenses(docs).drop("text")
