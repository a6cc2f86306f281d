"""Token ids of text columns, with every distinct word encoded once per worker.

Byte-pair tokenizers first cut a text into pieces (words, numbers, runs of
signs, white space) and encode each piece by itself. Most pieces repeat, so
the cutting is done here for whole batches with numpy, and the tokenizer sees
only pieces that the worker has not met yet. The two common piece rules are
recognised from the tokenizer's file. Texts with characters beyond Latin-1,
texts that hold one of the tokenizer's added tokens (such as an end marker) and
tokenizers with other rules are encoded whole by the tokenizer. Either way the
ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from stancekit.llm import text as tx

BYTE_PIECES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
KNOWN_PIECES = 1_000_000

SPACE, LETTER, NUMBER, OTHER = range(4)
# Kinds of the Latin-1 characters.
KINDS = np.array([SPACE if chr(c).isspace() and not 0x1C <= c <= 0x1F else LETTER if chr(c).isalpha()
                  else NUMBER if chr(c).isnumeric() else OTHER for c in range(256)], np.uint8)


def _apostrophes(chars, kinds, same_row, begins):
    """Move piece starts so that 's 't 'm 'd 're 've 'll are pieces of their own."""
    n = len(chars)
    at = np.flatnonzero(begins & (chars == ord("'")))
    at = at[at + 1 < n]
    at = at[(kinds[at + 1] == LETTER) & same_row[at + 1]]
    for i in at.tolist():
        one, two = chr(chars[i + 1]), "".join(map(chr, chars[i + 1 : i + 3])) if i + 2 < n and same_row[i + 2] else ""
        size = 1 if one in "stmd" else 2 if two in ("re", "ve", "ll") else 0
        if size:
            begins[i + 1] = False
            after = i + 1 + size
            if after < n and same_row[after] and kinds[after] == LETTER:
                begins[after] = True


def byte_pieces(chars: np.ndarray, kinds: np.ndarray, same_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces where one space belongs to the word after it."""
    begins = np.ones(len(chars), bool)
    begins[1:] = (kinds[1:] != kinds[:-1]) | ~same_row[1:]
    before_word = np.zeros(len(chars), bool)
    before_word[:-1] = (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & same_row[1:]
    begins |= before_word
    begins[1:][before_word[:-1] & (chars[:-1] == 0x20)] = False
    _apostrophes(chars, kinds, same_row, begins)
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(chars))


def word_pieces(chars: np.ndarray, kinds: np.ndarray, same_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces without white space; each digit is a piece."""
    begins = np.ones(len(chars), bool)
    begins[1:] = (kinds[1:] != kinds[:-1]) | ~same_row[1:] | (kinds[1:] == NUMBER)
    _apostrophes(chars, kinds, same_row, begins)
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(chars))
    words = kinds[starts] != SPACE
    return starts[words], ends[words]


class TokenIds:
    """Encodes text columns with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        self.lower = False
        if rules["pre_tokenizer"] == BYTE_PIECES and not rules["normalizer"]:
            self.cut = byte_pieces
        elif split.get("pattern") == {"Regex": WORD_PATTERN} and [
                n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]:
            self.cut, self.lower = word_pieces, True
        else:
            self.cut = None
        self.added = [t["content"].encode() for t in rules["added_tokens"]]
        if any(t["normalized"] for t in rules["added_tokens"]):
            self.cut = None     # such tokens may be spelled in other ways in the text
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids = self._encode(texts)
        size = np.array([len(x) for x in ids], np.int64)
        start = len(self.pool) + np.cumsum(size) - size
        self.pool = np.concatenate([self.pool, np.array([i for x in ids for i in x], np.uint32)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.start, self.size = (
            np.insert(old, at, new) for old, new in ((self.known, hashes), (self.start, start), (self.size, size)))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of Latin-1 texts, and each row's bounds in them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        lead = data[at]
        after = data[np.minimum(at + 1, len(data) - 1)]
        chars = np.where(lead < 0x80, lead, ((lead & 0x03) << 6) | (after & 0x3F)).astype(np.uint8)
        if self.lower:
            upper = ((chars >= 0x41) & (chars <= 0x5A)) | ((chars >= 0xC0) & (chars <= 0xDE) & (chars != 0xD7))
            chars = chars + (upper * 0x20).astype(np.uint8)
        rows = np.searchsorted(at, offsets)
        same_row = np.ones(len(chars) + 1, bool)
        same_row[rows] = False
        starts, ends = self.cut(chars, KINDS[chars], same_row[:-1])
        keys, first, which = np.unique(tx.span_hashes(tx.prefix_hashes(chars), starts, ends),
                                       return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        spot = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = spot < len(self.known)
        new[inside] = self.known[spot[inside]] != keys[inside]
        if new.any():
            body = chars.tobytes().decode("latin-1")
            self._learn(keys[new], [body[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            spot = np.searchsorted(self.known, keys)
        size = self.size[spot][which]
        total = np.concatenate([[0], np.cumsum(size)])
        take = np.arange(total[-1]) + np.repeat(self.start[spot][which] - total[:-1], size)
        return self.pool[take], total[np.searchsorted(starts, rows)]

    def _with_added_tokens(self, data: np.ndarray) -> np.ndarray:
        """Places where the bytes of an added token begin."""
        body, found = data.tobytes(), []
        for token in self.added:
            at = body.find(token)
            while at >= 0:
                found.append(at)
                at = body.find(token, at + 1)
        return np.array(found, np.int64)

    def encode(self, column: pa.Array):
        """Yield (first row, ids, bounds) for successive ranges of rows; row i's ids lie between bounds i and i+1."""
        for lo, hi, data, offsets in tx.chunks(column):
            whole = np.concatenate([np.flatnonzero(data >= 0xC4), self._with_added_tokens(data)])
            wide = np.unique(np.searchsorted(offsets, whole, side="right") - 1)
            if self.cut is None:
                wide = np.arange(hi - lo)
            if not len(wide):
                yield lo, *self._pieces(data, offsets)
                continue
            sizes = np.diff(offsets)
            narrow = np.ones(hi - lo, bool)
            narrow[wide] = False
            ids, bounds = self._pieces(data[np.repeat(narrow, sizes)], np.concatenate([[0], np.cumsum(sizes[narrow])]))
            parts = np.split(ids, bounds[1:-1]) if narrow.any() else []
            texts = [data[offsets[i] : offsets[i + 1]].tobytes().decode() for i in wide.tolist()]
            out: list = [None] * (hi - lo)
            for i, part in zip(np.flatnonzero(narrow).tolist(), parts):
                out[i] = part
            for i, part in zip(wide.tolist(), self._encode(texts)):
                out[i] = np.array(part, np.uint32)
            yield lo, np.concatenate(out), np.concatenate([[0], np.cumsum([len(p) for p in out])])


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder for a tokenizer file, kept for the life of the worker."""
    return TokenIds(path)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
