import datetime as dt

import pytest

from stancekit.operators import charts, rates
from stancekit.operators.corpus import orphan_comments, row_counts, scoring_corpus, training_set

COMMENT_SCHEMA = "id string, body string, link_id string, created_utc long, author_flair_text string, score long"


def test_label_join_multiplies_rows(spark):
    c = spark.createDataFrame([("c1", "hello there", "t3_a", 0, None, 1)], COMMENT_SCHEMA)
    labels = spark.createDataFrame([("c1", "1"), ("c1", "-1"), ("zz", "1")], "Input_id string, labeldjt string")
    t = training_set(c, labels).collect()
    assert sorted((r["positive"], r["negative"]) for r in t) == [(0, 1), (1, 0)]


def test_training_set_skips_null_body(spark):
    c = spark.createDataFrame([("c1", None, "t3_a", 0, None, 1)], COMMENT_SCHEMA)
    labels = spark.createDataFrame([("c1", "1")], "Input_id string, labeldjt string")
    assert training_set(c, labels).count() == 0


def test_corpus_filters_joins_and_renames(spark):
    c = spark.createDataFrame([
        ("a", "fine text", "t3_s1", 10, "Texas", 5),
        ("b", "sure /s", "t3_s1", 10, None, 1),
        ("c", "orphan", "t3_zz", 10, None, 1),
        ("d", "null link", None, 10, None, 1),
        ("e", None, "t3_s1", 10, None, 1),
    ], COMMENT_SCHEMA)
    s = spark.createDataFrame([("s1", "T", 7), ("s1", "T2", 8)], "id string, title string, score long")
    got = scoring_corpus(c, s).collect()
    assert sorted((r["id"], r["title"], r["comment_score"], r["submission_score"]) for r in got) == [
        ("a", "T", 5, 7), ("a", "T2", 5, 8)]
    counts = row_counts(c, s).collect()[0]
    assert tuple(counts) == (5, 3, 2, 2)
    orphans = {r["link_id"]: r["comment_rows"] for r in orphan_comments(c, s).collect()}
    assert orphans == {"t3_zz": 1, None: 1}


def _scored(spark, rows):
    return spark.createDataFrame(rows, "id string, submission_id string, title string, created_utc long, "
                                       "author_flair_text string, comment_score long, submission_score long, "
                                       "pos int, neg int")


def test_min_support_counts_more_than_ten(spark):
    rows = [(f"x{i}", "ten", "t", 0, None, 0, 0, 1, 0) for i in range(10)]
    rows += [(f"y{i}", "eleven", "t", 0, None, 0, 0, i % 2, 0) for i in range(11)]
    got = rates.submission_rates(_scored(spark, rows)).collect()
    assert [(r["submission_id"], r["comment_rows"]) for r in got] == [("eleven", 11)]


def test_top_k_ties_by_submission_then_null_title_first(spark):
    rows = []
    for sid, title in (("b", "x"), ("a", "y"), ("a", None), ("c", "z")):
        rows += [(f"{sid}{title}{i}", sid, title, 0, None, 0, 0, 1, 0) for i in range(11)]
    got = rates.top_positive_submissions(_scored(spark, rows), k=3).collect()
    assert [(r["submission_id"], r["title"]) for r in got] == [("a", None), ("a", "y"), ("b", "x")]


def test_state_rates_exact_names_only(spark):
    rows = [("1", "s", "t", 0, "Texas", 0, 0, 1, 0), ("2", "s", "t", 0, "texas", 0, 0, 1, 1),
            ("3", "s", "t", 0, "Canada", 0, 0, 0, 0), ("4", "s", "t", 0, None, 0, 0, 0, 0),
            ("5", "s", "t", 0, "Texas", 0, 0, 0, 1)]
    got = rates.state_rates(_scored(spark, rows)).collect()
    assert [(r["state"], r["Positive"], r["Negative"]) for r in got] == [("Texas", 0.5, 0.5)]


def test_rates_lie_between_zero_and_one(spark):
    rows = [(str(i), f"s{i % 3}", "t", i * 3600, None, i % 5 - 2, i % 4, i % 2, (i // 2) % 2) for i in range(60)]
    for r in rates.daily_rates(_scored(spark, rows)).collect():
        assert 0.0 <= r["Positive"] <= 1.0 and 0.0 <= r["Negative"] <= 1.0


def test_rolling_window_counts_trailing_days_including_empty(spark):
    day = 86400
    rows = [("a", "s", "t", 0 * day, None, 0, 0, 1, 0), ("b", "s", "t", 3 * day, None, 0, 0, 0, 1),
            ("c", "s", "t", 7 * day, None, 0, 0, 1, 1)]
    got = {r["date"]: (r["window_rows"], r["Positive7"]) for r in rates.rolling_rates(_scored(spark, rows)).collect()}
    assert got == {"1970-01-01": (1, 1.0), "1970-01-04": (2, 0.5), "1970-01-08": (2, 0.5)}


def test_state_map_right_join(spark):
    r = spark.createDataFrame([("California", 0.5, 0.25), ("Alaska", 0.1, 0.1)],
                              "state string, Positive double, Negative double")
    shapes = spark.createDataFrame([("california", None, 0.0, 0.0, 1, 1), ("california", None, 1.0, 1.0, 1, 2),
                                    ("wyoming", None, 2.0, 2.0, 2, 3)],
                                   "region string, subregion string, long double, lat double, shape_group long, "
                                   "vertex_order long")
    got = sorted(tuple(x) for x in charts.state_map_table(r, shapes).select("region", "vertex_order", "positive_pct")
                 .collect())
    assert got == [("california", 1, 50.0), ("california", 2, 50.0), ("wyoming", 3, None)]
    gap = {x["region"]: x["gap_pct"] for x in charts.state_gap_from_rates(r, shapes).collect()}
    assert gap == {"california": -25.0, "wyoming": None}


def test_daily_series_removes_bad_day_and_orders(spark):
    d = spark.createDataFrame([("2019-01-02", 0.1, 0.2), ("2018-12-31", 0.5, 0.5), ("2018-12-30", 0.3, 0.4)],
                              "date string, Positive double, Negative double")
    got = charts.daily_series(d).collect()
    assert [r["date"] for r in got] == [dt.date(2018, 12, 30), dt.date(2019, 1, 2)]
    assert got[0]["positive_pct"] == pytest.approx(30.0)


def test_repartitioning_changes_no_report(spark):
    rows = [(str(i), f"s{i % 5}", f"t{i % 3}", i * 4000, ["Texas", "Ohio", None][i % 3], i % 7 - 3, i % 4,
             (i * 7) % 2, (i * 11) % 3 % 2) for i in range(400)]
    df = _scored(spark, rows)
    for fn in (rates.daily_rates, rates.state_rates, rates.comment_score_rates, rates.submission_score_rates,
               lambda d: rates.submission_rates(d), lambda d: rates.top_positive_submissions(d, 3),
               rates.hourly_thread_activity, lambda d: rates.rolling_rates(d, 7), rates.score_bucket_rates):
        a = sorted(map(str, fn(df.repartition(1)).collect()))
        b = sorted(map(str, fn(df.repartition(11)).collect()))
        assert a == b
