"""Quote and sarcasm markers, as the corpus filter reads them.

Both patterns are Java regular expressions matched anywhere in the body
(``rlike``): ``.`` stops at line terminators, ``\\s`` is ASCII white space and
``$`` also matches before one final line terminator.

* A quote reply opens with the token ``&gt`` (the undecoded ``>``) after
  optional white space, followed by white space or the end. ``&gt;`` is not a
  quote under this rule.
* A sarcastic comment holds the standalone, case-sensitive token ``/s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_PATTERN = r"^(\s*)(&gt)(\s.*)?$"
SARCASM_PATTERN = r"^(.*\s)?(/s)(\s.*)?$"
CORPUS_FILTER_PATTERN = QUOTE_PATTERN + "|" + SARCASM_PATTERN

# Opt-in variants: a quote also opens with '&gt;' or '>', and the markers are
# found on any line of a multi-line body.
QUOTE_PATTERN_ANY_ENTITY = r"^(\s*)(&gt;?|>)(\s.*)?$"
MULTILINE_FLAG = "(?m)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_quote(body, any_entity: bool = False, multiline: bool = False) -> Column:
    pattern = QUOTE_PATTERN_ANY_ENTITY if any_entity else QUOTE_PATTERN
    return _col(body).rlike((MULTILINE_FLAG if multiline else "") + pattern)


def is_sarcasm(body, multiline: bool = False) -> Column:
    return _col(body).rlike((MULTILINE_FLAG if multiline else "") + SARCASM_PATTERN)


def kept_by_text_filters(body) -> Column:
    """True for a non-NULL body that is neither a quote reply nor sarcastic."""
    b = _col(body)
    return b.isNotNull() & ~b.rlike(CORPUS_FILTER_PATTERN)


# The same two patterns for DuckDB's RE2, used by reference SQL: '.' is spelled
# as "not a line terminator", '\s' as ASCII white space, and '$' allows one
# final line terminator, as in Java.
SQL_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
SQL_WS = r"[ \t\n\x0B\f\r]"
SQL_END = r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"
QUOTE_RE2 = rf"^{SQL_WS}*&gt(?:{SQL_WS}{SQL_DOT}*)?{SQL_END}"
SARCASM_RE2 = rf"^(?:{SQL_DOT}*{SQL_WS})?/s(?:{SQL_WS}{SQL_DOT}*)?{SQL_END}"
