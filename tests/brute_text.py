"""A plain-Python statement of the cleaning rules, used as a brute-force check.

It follows the written rules step by step on one string at a time and is only
used by the tests to compare against the Spark expressions.
"""

import re
import unicodedata

MARKS = {".", "!", "?", ",", ";", ":"}
CORE = set("abcdefghijklmnopqrstuvwxyz0123456789#$%'")
LINK = re.compile(r"\[([\w\s.]+)\]\(https?://[\w\s.\-#=/]+\)")
URL = re.compile(r"https?://[\w\s.\-/]+")


def _is_letter_or_number(ch: str) -> bool:
    return unicodedata.category(ch)[0] in ("L", "N")


def _edge_split(word: str) -> list[str]:
    positions = [i for i, ch in enumerate(word) if ch in CORE]
    if len(positions) < 2:
        return [word]
    first, last = positions[0], positions[-1]
    return list(word[:first]) + [word[first:last + 1]] + list(word[last + 1:])


def clean(text):
    if text is None:
        return None
    s = text.replace("\n", " ").replace("\t", " ")
    s = LINK.sub(lambda m: m.group(1), s)
    s = URL.sub(" ", s)
    words = [w for w in s.split(" ") if w]
    toks = []
    for w in words:
        toks.extend(_edge_split(w.lower()))
    toks = [t for t in toks if any(_is_letter_or_number(c) or c in MARKS for c in t)]
    uni = [t for t in toks if t not in MARKS]
    bi = [toks[i] + "_" + toks[i + 1] for i in range(len(toks) - 1)
          if toks[i] not in MARKS and toks[i + 1] not in MARKS]
    tri = [toks[i] + "_" + toks[i + 1] + "_" + toks[i + 2] for i in range(len(toks) - 2)
           if toks[i] not in MARKS and toks[i + 1] not in MARKS and toks[i + 2] not in MARKS]
    return " ".join(toks), " ".join(uni), " ".join(bi), " ".join(tri)


def terms(text):
    c = clean(text)
    if c is None:
        return None
    return c[1].split(" ") + c[2].split(" ") + c[3].split(" ")
