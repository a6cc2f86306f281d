"""Token links against a version that tokenizes whole texts. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stancekit.llm import alignment
from stancekit.llm.token_ids import tokenizer_path

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def odd_texts():
    rnd = random.Random(3)
    words = ["tree", "unbelievably", "río", "œuvre", "漢字", "it's", "x1", "--", "mit", "<|endoftext|>", "<s>", "</s>", "12345",
             "don't", "\x00", " ", "　", " ", "\u0085", "🙂", "é", "\x1c", "﻿"]
    gaps = [" ", " ", " ", "  ", "\n", "\t ", " \n ", "", "\r\n", "   "]
    texts = ["".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randrange(1, 40))) for _ in range(150)]
    return texts + [None, "", " ", "  ", "a ", " a", "\n", "a▁b", "a" * 5000, "ab" * 999, "a b", "a b", "é è", "x" * 3 + " " * 70]


def whole_text(a, b, bytes_of, text):
    """Ids and byte ends of both tokenizers, cut into groups."""
    sides, whole = [], (" " + (text or "")).encode()
    for ids, table in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, bytes_of[0]), (b.encode(text or ""), bytes_of[1])):
        if not text or b"".join(table[i] for i in ids) != whole:
            return []
        sides.append((ids, np.cumsum([len(table[i]) for i in ids]).tolist()))
    groups, last = [], 0
    for end in sorted(set(sides[0][1]) & set(sides[1][1])):
        groups.append([[i for i, e in zip(*side) if last < e <= end] for side in sides])
        last = end
    return groups


def test_links_of_odd_texts(spark):
    texts = odd_texts()
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    made = alignment.Aligner(*PATHS)
    groups = [whole_text(a, b, (made.bytes_a, made.bytes_b), t) for t in texts]
    links = [Counter((x, y) for g in doc for x in g[0] for y in g[1]) for doc in groups]
    counts = Counter(p for doc in links for p in doc)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    got = {r["doc_id"]: r for r in alignment.token_links(docs, *PATHS).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, (doc, linked) in enumerate(zip(groups, links)):
        r = got[i]
        name = ";".join("|".join(",".join(map(str, side)) for side in g) for g in doc)
        want = (sum(len(g[0]) for g in doc), sum(len(g[1]) for g in doc), len(doc), sum(linked.values()),
                sum(n for p, n in linked.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in linked.items()),
                hashlib.sha256(name.encode()).hexdigest() if doc else "")
        assert tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) == want, texts[i]
    assert sum(1 for g in groups if g) > 100


def test_matrix_product():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 9))
    sparse = [alignment.from_entries(*np.nonzero(m), m[np.nonzero(m)], len(m)) for m in (left, right)]
    for made, want in ((alignment.multiply(*sparse), left @ right), (alignment.transpose(sparse[0], 5), left.T)):
        dense = np.zeros(want.shape, int)
        dense[made.rows(), made.columns] = made.values
        assert (dense == want).all()


def test_no_documents(spark):
    assert alignment.token_links(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
