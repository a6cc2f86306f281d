"""Comment-text cleaning as native Spark column expressions.

A body is cleaned in these steps, each a ``Column -> Column`` function so
that the whole chain runs inside the JVM with no Python worker:

1. :func:`flatten_whitespace`  every newline and tab becomes a space (``\\r`` stays).
2. :func:`unwrap_links`        a Markdown link ``[text](http...)`` becomes its text.
3. :func:`strip_urls`          a remaining ``http(s)://`` URL becomes a space.
4. :func:`raw_tokens`          split on U+0020, lower-case, and split each word's
                               edge punctuation into one-character tokens.
5. :func:`keep_tokens`         drop tokens with no letter, number or boundary mark.
6. :func:`unigrams`, :func:`bigrams`, :func:`trigrams`
                               n-grams that never span a boundary mark.
7. :func:`clean_text` / :func:`terms`
                               the four space-joined strings, or one term array.

Regular expressions are written for Java (Spark's engine). Character classes
are spelled out so that ``\\w`` and ``\\s`` keep their Unicode meaning:
a word character is a Unicode letter, number or ``_`` and white space is the
Unicode space separators plus the ASCII and C1 control white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boundary marks: tokens that end n-grams and are left out of unigrams.
BOUNDARY_MARKS = [".", "!", "?", ",", ";", ":"]

# Core characters of a word: its span from the first to the last of these
# stays one token; characters outside the span become their own tokens.
CORE_CHARS = "a-z0-9#$%'"

# Unicode word characters and white space, spelled out for Java regexes.
WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\p{Z}\t-\r\x1C-\x1F\x85"

# A Markdown link whose anchor is words, spaces and dots and whose target is a
# plain http(s) URL; the anchor text (group 1) replaces the whole link.
LINK_PATTERN = rf"\[([{WORD_CLASS}{SPACE_CLASS}.]+)\]\(https?://[{WORD_CLASS}{SPACE_CLASS}.\-#=/]+\)"

# A bare URL. White space is part of the class, so a URL runs on over the
# following words up to the first other character (such as a comma or '?').
URL_PATTERN = rf"https?://[{WORD_CLASS}{SPACE_CLASS}.\-/]+"

# Opt-in URL rule that ends a URL at the first white space.
URL_PATTERN_TO_SPACE = rf"https?://[{WORD_CLASS}.\-/]+"

# One token of a lower-cased, space-separated string, tried in this order:
#   a span from a core character to the last core character of the word;
#   a whole word with fewer than two core characters (possessive, so linear);
#   any other single character (edge punctuation outside the core span).
TOKEN_PATTERN = (
    f"[{CORE_CHARS}][^ ]*[{CORE_CHARS}]"
    f"|(?<![^ ])(?=[^ ])[^ {CORE_CHARS}]*+[{CORE_CHARS}]?[^ {CORE_CHARS}]*+(?![^ ])"
    "|[^ ]"
)

# Opt-in token rule where every Unicode letter and number is a core character.
UNICODE_CORE = r"\p{L}\p{N}#$%'"
TOKEN_PATTERN_UNICODE = (
    f"[{UNICODE_CORE}][^ ]*[{UNICODE_CORE}]"
    f"|(?<![^ ])(?=[^ ])[^ {UNICODE_CORE}]*+[{UNICODE_CORE}]?[^ {UNICODE_CORE}]*+(?![^ ])"
    "|[^ ]"
)

# A token survives when it holds a letter, a number or a boundary mark.
KEEP_TOKEN_PATTERN = r"[\p{L}\p{N}.!?,;:]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_whitespace(text) -> Column:
    """Replace each ``\\n`` and ``\\t`` with a space; carriage returns stay."""
    spaced = F.replace(_col(text), F.lit("\n"), F.lit(" "))
    return F.replace(spaced, F.lit("\t"), F.lit(" "))


def unwrap_links(text) -> Column:
    """Replace a Markdown link with its anchor text."""
    return F.regexp_replace(_col(text), LINK_PATTERN, "$1")


def strip_urls(text, stop_at_space: bool = False) -> Column:
    """Replace each remaining http(s) URL with one space."""
    pattern = URL_PATTERN_TO_SPACE if stop_at_space else URL_PATTERN
    return F.regexp_replace(_col(text), pattern, " ")


def prepare(text, stop_urls_at_space: bool = False) -> Column:
    """Steps 1-3: whitespace, links and URLs, before tokenising."""
    return strip_urls(unwrap_links(flatten_whitespace(text)), stop_urls_at_space)


def raw_tokens(prepared, unicode_core: bool = False) -> Column:
    """Lower-case, split on spaces and split edge punctuation off each word.

    A word with two or more core characters yields each character before its
    first core character, the span from first to last core character, and each
    character after it; a word with fewer stays whole (``i.``, ``...``).
    """
    pattern = TOKEN_PATTERN_UNICODE if unicode_core else TOKEN_PATTERN
    return F.regexp_extract_all(F.lower(_col(prepared)), F.lit(pattern), 0)


def keep_tokens(tokens) -> Column:
    """Drop tokens without a letter, number or boundary mark (``$$`` goes, ``:)`` stays).

    Most tokens begin with a letter from a to z, which a comparison tells faster than a pattern.
    """
    return F.filter(_col(tokens), lambda t: ((t >= "a") & (t < "{")) | t.rlike(KEEP_TOKEN_PATTERN))


def tokens(text, stop_urls_at_space: bool = False, unicode_core: bool = False) -> Column:
    """The parsed token array of a body (NULL for a NULL body)."""
    return keep_tokens(raw_tokens(prepare(text, stop_urls_at_space), unicode_core))


def _masked(toks: Column) -> Column:
    """Tokens with boundary marks replaced by NULL, so joins across them vanish."""
    return F.transform(toks, lambda t: F.when(~t.isin(*BOUNDARY_MARKS), t))


def unigrams(toks) -> Column:
    """All tokens that are not boundary marks, in order, repeats kept."""
    return F.filter(_col(toks), lambda t: ~t.isin(*BOUNDARY_MARKS))


def _pairs(masked: Column) -> Column:
    n = F.greatest(F.size(masked) - 1, F.lit(0))
    return F.zip_with(
        F.slice(masked, 1, n), F.slice(masked, 2, n), lambda a, b: F.concat(a, F.lit("_"), b)
    )


def bigrams(toks) -> Column:
    """Adjacent token pairs joined by ``_``, never across a boundary mark."""
    return F.filter(_pairs(_masked(_col(toks))), lambda x: x.isNotNull())


def trigrams(toks) -> Column:
    """Adjacent token triples joined by ``_``, never across a boundary mark."""
    masked = _masked(_col(toks))
    pairs = _pairs(masked)
    n = F.greatest(F.size(masked) - 2, F.lit(0))
    triples = F.zip_with(
        F.slice(pairs, 1, n), F.slice(masked, 3, n), lambda p, c: F.concat(p, F.lit("_"), c)
    )
    return F.filter(triples, lambda x: x.isNotNull())


def _split_order(arr: Column) -> Column:
    """An n-gram list as splitting its space-joined string gives it: empty -> ['']."""
    return F.when(F.size(arr) == 0, F.array(F.lit(""))).otherwise(arr)


def with_tokens(df, text: str = "body", out: str = "tokens", **opts):
    """Append the parsed token array of ``text`` as column ``out``."""
    return df.withColumn(out, tokens(F.col(text), **opts))


def with_ngrams(df, toks: str = "tokens"):
    """Append ``unigram_list``, ``bigram_list`` and ``trigram_list`` from a token column.

    Each intermediate array (masked tokens, then adjacent pairs) is its own
    projection and is referenced by name afterwards. The optimizer does not
    inline a costly expression that is read more than once, so the masking
    and pairing run once per row instead of once per reference. Followers are
    looked up in place, which copies no arrays; past the end they are NULL.
    """
    def followed_by(grams: str, distance: int) -> Column:
        return F.transform(grams, lambda g, i: F.concat(g, F.lit("_"), F.get("__masked", i + distance)))

    staged = df.withColumn("__masked", _masked(F.col(toks)))
    staged = staged.withColumn("__pairs", followed_by("__masked", 1))
    triples = followed_by("__pairs", 2)
    return staged.withColumns(
        {
            "unigram_list": unigrams(F.col(toks)),
            "bigram_list": F.filter("__pairs", lambda x: x.isNotNull()),
            "trigram_list": F.filter(triples, lambda x: x.isNotNull()),
        }
    ).drop("__masked", "__pairs")


def clean_text(df, text: str = "body", keep=(), **opts):
    """Clean ``text`` into ``parsed``, ``unigrams``, ``bigrams`` and ``trigrams`` strings."""
    staged = with_ngrams(with_tokens(df.select(*keep, text), text, "tokens", **opts))
    return staged.select(
        *keep,
        F.array_join("tokens", " ").alias("parsed"),
        F.array_join("unigram_list", " ").alias("unigrams"),
        F.array_join("bigram_list", " ").alias("bigrams"),
        F.array_join("trigram_list", " ").alias("trigrams"),
    )


def terms_from_ngrams(uni="unigram_list", bi="bigram_list", tri="trigram_list") -> Column:
    """Unigrams, then bigrams, then trigrams; each empty order adds one ``''`` term."""
    return F.concat(_split_order(_col(uni)), _split_order(_col(bi)), _split_order(_col(tri)))


def with_terms(df, text: str = "body", out: str = "terms", **opts):
    """Append the combined term array of ``text`` as ``out`` (NULL for NULL text).

    Other columns are kept; the helper columns used on the way are dropped.
    """
    staged = with_ngrams(with_tokens(df, text, "__tokens", **opts), "__tokens")
    return staged.withColumn(out, terms_from_ngrams()).drop(
        "__tokens", "unigram_list", "bigram_list", "trigram_list"
    )


# ---------------------------------------------------------------- reference SQL
# The same cleaning rules as a DuckDB (RE2) statement, for comparing the Spark
# expressions with an independent engine. ``terms_sql(source, keys)`` returns
# CTEs ending in ``<name>(keys..., body, toks, uni, bi, tri, terms)``. Before
# lower-casing, 'İ' and a word-final 'Σ' are mapped the way Java and Python
# lower-case them (DuckDB's lower differs on exactly these two).

_RE2_WORD = r"\p{L}\p{N}_"
_RE2_SPACE = r"\p{Z}\t-\r\x{1C}-\x{1F}\x{85}"
LINK_RE2 = rf"\[([{_RE2_WORD}{_RE2_SPACE}.]+)\]\(https?://[{_RE2_WORD}{_RE2_SPACE}.\-#=/]+\)"
URL_RE2 = rf"https?://[{_RE2_WORD}{_RE2_SPACE}.\-/]+"
_CORE = "[a-z0-9#$%'']"
_NOT_CORE = "[^a-z0-9#$%'']"
_MARKS_SQL = "['.', '!', '?', ',', ';', ':']"


def terms_sql(source: str, keys: list[str], name: str = "cleaned") -> str:
    k = ", ".join(keys)
    return f"""
{name}_src AS (SELECT {k}, body FROM {source}),
{name}_prep AS (
  SELECT {k}, body,
         lower(regexp_replace(replace(
           regexp_replace(regexp_replace(replace(replace(body, chr(10), ' '), chr(9), ' '),
                                         '{LINK_RE2}', '\\1', 'g'),
                          '{URL_RE2}', ' ', 'g'),
           'İ', 'i' || chr(775)), '(\\p{{L}})Σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g')) AS s
  FROM {name}_src),
{name}_tok AS (
  SELECT {k}, body,
         list_filter(flatten(list_transform(list_filter(string_split(s, ' '), lambda w: w <> ''),
           lambda w: CASE WHEN regexp_matches(w, '{_CORE}.*{_CORE}')
             THEN list_concat(
                    list_filter(string_split(regexp_extract(w, '^({_NOT_CORE}*)', 1), ''), lambda x: x <> ''),
                    [regexp_extract(w, '{_CORE}.*{_CORE}')],
                    list_filter(string_split(regexp_extract(w, '{_CORE}({_NOT_CORE}*)$', 1), ''), lambda x: x <> ''))
             ELSE [w] END)),
           lambda t: regexp_matches(t, '[\\p{{L}}\\p{{N}}.!?,;:]')) AS toks
  FROM {name}_prep),
{name}_grams AS (
  SELECT {k}, body, toks,
         list_filter(toks, lambda t: NOT list_contains({_MARKS_SQL}, t)) AS uni,
         list_filter(list_transform(range(1, len(toks)), lambda i:
           CASE WHEN NOT list_contains({_MARKS_SQL}, toks[i]) AND NOT list_contains({_MARKS_SQL}, toks[i + 1])
                THEN toks[i] || '_' || toks[i + 1] END), lambda x: x IS NOT NULL) AS bi,
         list_filter(list_transform(range(1, len(toks) - 1), lambda i:
           CASE WHEN NOT list_contains({_MARKS_SQL}, toks[i]) AND NOT list_contains({_MARKS_SQL}, toks[i + 1])
                 AND NOT list_contains({_MARKS_SQL}, toks[i + 2])
                THEN toks[i] || '_' || toks[i + 1] || '_' || toks[i + 2] END), lambda x: x IS NOT NULL) AS tri
  FROM {name}_tok),
{name} AS (
  SELECT {k}, body, toks, uni, bi, tri,
         CASE WHEN body IS NULL THEN NULL ELSE list_concat(
           CASE WHEN len(uni) = 0 THEN [''] ELSE uni END,
           CASE WHEN len(bi) = 0 THEN [''] ELSE bi END,
           CASE WHEN len(tri) = 0 THEN [''] ELSE tri END) END AS terms
  FROM {name}_grams)
"""
