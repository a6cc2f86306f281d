"""Scalar column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 US states plus the District of Columbia, as exact flair texts.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut", "Delaware",
    "District of Columbia", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas",
    "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi", "Missouri",
    "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina",
    "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota",
    "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]

POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_unit(key, salt: str | None = None) -> Column:
    """A repeatable number in [0, 1) from a string key.

    The first eight hex digits of the MD5 of the UTF-8 text (``salt:key`` when
    a salt is given), read as an unsigned integer and divided by 2^32. It is a
    pure function of the key, so samples and splits built on it do not depend
    on partitioning, retries or the engine evaluating it.
    """
    text = _col(key) if salt is None else F.concat(F.lit(salt + ":"), _col(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def strip_prefix(col, n: int = 3) -> Column:
    """Drop the first ``n`` characters, whatever they are (``t3_abc`` -> ``abc``)."""
    return F.substring(_col(col), n + 1, 2147483647)


def epoch_day(col) -> Column:
    """Epoch seconds to the UTC calendar day as ``yyyy-MM-dd``, whatever the session zone."""
    days = F.floor(_col(col) / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def epoch_day_number(col) -> Column:
    """Epoch seconds to the whole UTC day number since 1970-01-01."""
    return F.floor(_col(col) / F.lit(86400)).cast("int")


def epoch_hour(col) -> Column:
    """Epoch seconds truncated to the whole UTC hour, as a timestamp."""
    return F.timestamp_seconds(F.floor(_col(col) / F.lit(3600)) * F.lit(3600))


def parse_date(col) -> Column:
    """An ISO ``yyyy-MM-dd`` string to a DATE."""
    return F.to_date(_col(col), "yyyy-MM-dd")


def label_flag(col, value: str) -> Column:
    """1 when the label string equals ``value`` exactly, else 0 (NULL included)."""
    return F.when(_col(col) == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def positive_label(col) -> Column:
    return label_flag(col, "1")


def negative_label(col) -> Column:
    return label_flag(col, "-1")


def label_class(col) -> Column:
    """How the job reads a raw label: ``positive``, ``negative`` or ``neither``."""
    c = _col(col)
    return (
        F.when(c == F.lit("1"), F.lit("positive"))
        .when(c == F.lit("-1"), F.lit("negative"))
        .otherwise(F.lit("neither"))
    )


def above(col, threshold: float) -> Column:
    """1 when the value is strictly above ``threshold``, else 0."""
    return (_col(col) > F.lit(float(threshold))).cast("int")


def region_key(col) -> Column:
    """The map region key of a state name: the name lower-cased."""
    return F.lower(_col(col))


def percent(col) -> Column:
    return _col(col) * F.lit(100.0)


def gap_pct(positive, negative) -> Column:
    """Negative minus positive, in percentage points."""
    return (_col(negative) - _col(positive)) * F.lit(100.0)


def score_bucket(col) -> Column:
    """Power-of-two bucket of a vote score: 0 for 0, else sign * (floor(log2 |s|) + 1).

    Computed from the bit length of ``|s|`` so that it is exact for every long.
    """
    s = _col(col)
    bits = F.length(F.bin(F.abs(s))).cast("int")
    bits = F.when(s == F.lit(-9223372036854775808), F.lit(64)).otherwise(bits)
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when(s == 0, F.lit(0))
        .when(s > 0, bits)
        .otherwise(-bits)
        .cast("int")
    )


# DuckDB forms of the key hash, the UTC day and the state list, used by reference SQL.
SQL_UNIT = "(CAST(CAST(('0x' || substr(md5({x}), 1, 8)) AS UBIGINT) AS DOUBLE) / 4294967296.0::DOUBLE)"
SQL_DAY = "CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS VARCHAR)"
SQL_STATES = ", ".join("'" + s + "'" for s in US_STATES)
