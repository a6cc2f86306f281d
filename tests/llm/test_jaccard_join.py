"""The Jaccard join against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

from stancekit.llm import jaccard_join

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def all_pairs(rows, percent=80):
    """(n_shingles, component) per row by comparing every two sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    name = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((d, len(s), name[g]) for (d, _), s, g in zip(rows, sets, group)), key=repr)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, digest string").repartition(3)
    return sorted((tuple(r) for r in jaccard_join.jaccard_components(docs, **options).collect()), key=repr)


def edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = rnd.randrange(len(words)), rnd.random()
        words[at : at + (kind < 0.6)] = [] if kind < 0.2 else [f"e{rnd.randrange(40)}"]
    return " ".join(words)


def corpus(rnd):
    bases = [[f"w{rnd.randrange(500)}" for _ in range(n)] for n in (12, 40, 90, 91, 200)]
    bases.append(bases[3][:60] + bases[4][:60])
    texts = [edited(rnd, rnd.choice(bases), rnd.randrange(0, 9)) for _ in range(260)]
    texts += [None, "", " \n ", "one", "One", "one two", "a b c d", "A b\tc  d", "a b c d e", "a b c d e f", "é É", "x " * 500]
    texts += texts[:20]
    return [(i, t) for i, t in enumerate(texts)]


def test_against_all_pairs(spark):
    rows = corpus(random.Random(4)) + [(None, "one two"), (None, None), (None, "nobody else wrote this"), (7, "one two")]
    assert found(spark, rows) == all_pairs(rows)


def test_regions_are_divided(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_REGION", 8)
    monkeypatch.setattr(jaccard_join, "SIZE_STEP", 2.0)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4)
    rows = corpus(random.Random(5))[:150]
    assert found(spark, rows, percent=70) == all_pairs(rows, 70)


def test_no_documents(spark):
    assert found(spark, []) == []
