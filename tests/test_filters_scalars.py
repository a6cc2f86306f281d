import hashlib

from stancekit.functions.filters import is_quote, is_sarcasm, kept_by_text_filters
from stancekit.functions.scalar import (
    above, epoch_day, gap_pct, key_unit, label_class, negative_label, positive_label, score_bucket, strip_prefix,
)

DROP_QUOTE = ["&gt", "&gt quoted", "\n&gt quoted", "&gt\nquoted"]
DROP_SARCASM = ["/s", "sure /s", "yes /s really", "sure\n/s", "sure /s\n"]
KEEP = ["&gt; quoted", "> quoted", "a &gt b", "km/s", "sure /s.", "sure /S", "sure\n\n/s", "a\nb /s", "&gt a\nb"]


def test_text_filter_cases(spark):
    rows = [(b,) for b in DROP_QUOTE + DROP_SARCASM + KEEP] + [(None,)]
    df = spark.createDataFrame(rows, "body string")
    got = {r["body"]: r["k"] for r in df.select("body", kept_by_text_filters("body").alias("k")).collect()}
    for b in DROP_QUOTE + DROP_SARCASM:
        assert got[b] is False, repr(b)
    for b in KEEP:
        assert got[b] is True, repr(b)
    assert not got[None]


def test_quote_and_sarcasm_flags_separately(spark):
    df = spark.createDataFrame([("&gt quoted /s",), ("plain",)], "body string")
    r = df.select(is_quote("body").alias("q"), is_sarcasm("body").alias("s")).collect()
    assert (r[0]["q"], r[0]["s"]) == (True, True)
    assert (r[1]["q"], r[1]["s"]) == (False, False)


def test_strip_prefix_and_days(spark):
    df = spark.createDataFrame([("t3_abc", 1546300799), ("xyzabc", 1546300800), ("t3", 0)], "l string, t long")
    got = df.select(strip_prefix("l").alias("p"), epoch_day("t").alias("d")).collect()
    assert [r["p"] for r in got] == ["abc", "abc", ""]
    assert [r["d"] for r in got] == ["2018-12-31", "2019-01-01", "1970-01-01"]


def test_epoch_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        d = spark.createDataFrame([(1546300800,)], "t long").select(epoch_day("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == "2019-01-01"


def test_label_flags(spark):
    df = spark.createDataFrame([("1",), ("-1",), ("0",), ("1.0",), (" 1",), (None,)], "l string")
    got = df.select(positive_label("l"), negative_label("l"), label_class("l")).collect()
    assert [tuple(r) for r in got] == [(1, 0, "positive"), (0, 1, "negative"), (0, 0, "neither"),
                                       (0, 0, "neither"), (0, 0, "neither"), (0, 0, "neither")]


def test_strict_thresholds_and_gap(spark):
    df = spark.createDataFrame([(0.2, 0.25, 0.25, 0.75), (0.21, 0.26, 0.0, 0.0)], "p double, n double, a double, b double")
    got = df.select(above("p", 0.2), above("n", 0.25), gap_pct("a", "b")).collect()
    assert [tuple(r) for r in got] == [(0, 0, 50.0), (1, 1, 0.0)]


def test_key_unit_matches_md5(spark):
    keys = ["abc", "", "é😀", "1000002d"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(key_unit("k", "pos")).collect()]
    for k, g in zip(keys, got):
        want = int(hashlib.md5(("pos:" + k).encode("utf-8")).hexdigest()[:8], 16) / 2 ** 32
        assert g == want


def test_score_bucket(spark):
    vals = [0, 1, 2, 3, 4, -1, -2, -3, 1023, 1024, None, 9223372036854775807, -9223372036854775808]
    df = spark.createDataFrame([(v,) for v in vals], "s long")
    got = [r[0] for r in df.select(score_bucket("s")).collect()]
    want = [0, 1, 2, 2, 3, -1, -2, -2, 10, 11, None, 63, -64]
    assert got == want


def test_opt_in_quote_entities_and_multiline(spark):
    df = spark.createDataFrame([("&gt; quoted",), ("> quoted",), ("a\nb /s",), ("first\n&gt quoted",)], "body string")
    got = df.select(is_quote("body", any_entity=True).alias("q"), is_sarcasm("body", multiline=True).alias("s"),
                    is_quote("body", multiline=True).alias("qm")).collect()
    assert [r["q"] for r in got] == [True, True, False, False]
    assert [r["s"] for r in got] == [False, False, True, False]
    assert [r["qm"] for r in got] == [False, False, False, True]
