import math

from stancekit.operators.approx import approx_distinct_per_day, approx_quantiles_per_day, approx_top_terms


def test_distinct_authors_exact_on_small_days_close_on_large(spark):
    rows = [(i % 50, f"a{i % 37}") for i in range(2000)]
    rows += [(86400 + i, f"b{i}") for i in range(5000)]
    rows += [(5, None), (5, "[deleted]")]
    df = spark.createDataFrame(rows, "created_utc long, author string")
    got = {r["date"]: r["authors"] for r in approx_distinct_per_day(df, exact_below=1000).collect()}
    assert got["1970-01-01"] == 38
    assert abs(got["1970-01-02"] - 5000) <= 0.05 * 5000


def test_quantile_ranks_within_one_percent(spark):
    vals = [((i * 7919) % 1000) - 300 for i in range(5000)]
    df = spark.createDataFrame([(0, v) for v in vals] + [(0, None)], "created_utc long, score long")
    r = approx_quantiles_per_day(df).collect()[0]
    s = sorted(vals)
    n = len(s)
    assert r["n"] == n
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(s) if v == r[name]]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_top_terms_within_error_bound(spark):
    rows = [(["common"] * 5 + [f"t{i % 50}", f"rare{i}", ""],) for i in range(3000)]
    df = spark.createDataFrame(rows, "terms array<string>").repartition(6)
    got = {r["term"]: r["occurrences"] for r in approx_top_terms(df, k=10, tracked=1000).collect()}
    total = 3000 * 7
    assert abs(got["common"] - 15000) <= 0.001 * total
    assert "" not in got and len(got) == 10
