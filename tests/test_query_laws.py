"""Laws of jobs without a fixed SQL result, checked on the sf0.01 tables against exact computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from stancekit.functions.scalar import epoch_day
from stancekit.plans import modeling, tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_authors_within_bounds(spark, folder):
    got = {r["date"]: r["authors"] for r in tables.approx_daily_distinct_authors(spark, folder).collect()}
    c = spark.read.parquet(folder + "/comments.parquet")
    exact = {r["date"]: r["n"] for r in c.groupBy(epoch_day("created_utc").alias("date"))
             .agg(F.countDistinct("author").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        if n <= 100:
            assert got[d] == n
        else:
            assert abs(got[d] - n) <= 0.05 * n


def test_score_quantile_ranks(spark, folder):
    c = spark.read.parquet(folder + "/comments.parquet").filter("score IS NOT NULL")
    scores = {}
    for r in c.select(epoch_day("created_utc").alias("date"), "score").collect():
        scores.setdefault(r["date"], []).append(r["score"])
    for r in tables.approx_comment_score_quantiles(spark, folder).collect():
        s = sorted(scores[r["date"]])
        n = len(s)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(s) if v == r[name]]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (r["date"], name)


def test_top_terms_error_bounds(spark, folder):
    got = {r["term"]: r["occurrences"] for r in tables.approx_top_terms(spark, folder).collect()}
    docs = tables.comment_terms(spark, folder)
    exact = docs.select(F.explode_outer("terms").alias("t")).filter("t IS NOT NULL AND t <> ''") \
        .groupBy("t").count().collect()
    true = {r["t"]: r["count"] for r in exact}
    total = sum(true.values())
    assert len(got) == 100
    for t, est in got.items():
        assert abs(est - true[t]) <= 0.001 * total
    hundredth = sorted(true.values(), reverse=True)[99]
    for t, n in true.items():
        if n > hundredth + 0.002 * total:
            assert t in got


def test_full_scoring_laws(spark, folder):
    scored = modeling.score_full_corpus(spark, folder)
    corpus = modeling.build_scoring_corpus(spark, folder)
    assert scored.count() == corpus.count()
    bad = scored.filter((F.col("p_pos") < 0) | (F.col("p_pos") > 1) | (F.col("p_neg") < 0) | (F.col("p_neg") > 1)
                        | (F.col("pos") != (F.col("p_pos") > 0.2).cast("int"))
                        | (F.col("neg") != (F.col("p_neg") > 0.25).cast("int")))
    assert bad.count() == 0
    sample = modeling.score_comments(spark, folder)
    assert sample.join(corpus, "id", "left_anti").count() == 0


def test_model_roundtrip_equal(spark, folder):
    r = modeling.model_roundtrip(spark, folder)
    worst = r.select(F.max(F.greatest(F.abs(F.col("p_pos_before") - F.col("p_pos_after")),
                                      F.abs(F.col("p_neg_before") - F.col("p_neg_after"))))).collect()[0][0]
    assert worst <= 1e-12


def test_exact_copies_share_a_cluster(spark, folder):
    clusters = tables.near_duplicate_clusters(spark, folder)
    comments = spark.read.parquet(folder + "/comments.parquet")
    long_bodies = comments.filter(F.size(F.split("body", " ")) >= 8).select("id", "retrieved_at", "body").distinct()
    joined = long_bodies.join(clusters, ["id", "retrieved_at"], "left")
    per_body = joined.groupBy("body").agg(F.countDistinct("cluster_key").alias("k"), F.count(F.lit(1)).alias("n"),
                                          F.sum(F.col("cluster_key").isNull().cast("int")).alias("missing"))
    assert per_body.filter((F.col("n") >= 2) & ((F.col("k") != 1) | (F.col("missing") > 0))).count() == 0


def test_daily_model_scores_cover_the_corpus(spark, folder):
    days = modeling.daily_model_scores(spark, folder)
    total = days.agg(F.sum("comment_rows")).collect()[0][0]
    assert total == modeling.build_scoring_corpus(spark, folder).count()
    assert days.filter((F.col("mean_p_pos") < 0) | (F.col("mean_p_pos") > 1) | (F.col("pos_rows") > F.col("comment_rows"))).count() == 0


def test_title_vs_comments_one_row_per_thread_version(spark, folder):
    t = modeling.thread_title_vs_comments(spark, folder)
    assert t.groupBy("submission_id", "retrieved_at").count().filter("count > 1").count() == 0
    assert t.filter("comment_rows <= 10").count() == 0


def test_sampling_before_tokenising_gives_the_corpus_sample(spark):
    from stancekit.operators.corpus import scoring_corpus
    from stancekit.operators.sampling import sample_by_key

    folder = os.path.join(data_root(), "sf0.01")
    c = spark.read.parquet(folder + "/comments.parquet")
    s = spark.read.parquet(folder + "/submissions.parquet")
    early = scoring_corpus(sample_by_key(c, "id", 0.05), s)
    late = sample_by_key(scoring_corpus(c, s), "id", 0.05)
    assert sorted(map(str, early.collect())) == sorted(map(str, late.collect()))
