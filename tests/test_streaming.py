import datetime as dt

from pyspark.sql import functions as F
from stancekit.streaming import jobs

SCHEMA = ("id string, body string, link_id string, created_utc long, author string, author_flair_text string, "
          "score long, subreddit string, controversiality long, gilded long, edited long, retrieved_at timestamp")


def _rows(n, start=0):
    base = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    return [(f"c{i % 7}", f"body {i}", "t3_s1", 1546300800 + i * 3600, "u", None, i, "f", 0, 0, None,
             base + dt.timedelta(hours=i)) for i in range(start, start + n)]


def _flags(df):
    return df.withColumns({"pos": (F.col("comment_score") % 2).cast("int"), "neg": F.lit(0)})


def _land(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(1).write.mode("append").parquet(path)


def test_daily_stream_equals_batch_after_restart(spark, tmp_out):
    landing, out = tmp_out + "/landing", tmp_out + "/out"
    subs = spark.createDataFrame([("s1", "T", 3)], "id string, title string, score long")
    _land(spark, landing, _rows(30))
    schema = spark.read.parquet(landing).schema
    jobs.daily_rates_stream(spark, landing, schema, subs, _flags, out, max_files=1)
    _land(spark, landing, _rows(30, start=30))
    got = {r["date"]: (r["Positive"], r["Negative"])
           for r in jobs.daily_rates_stream(spark, landing, schema, subs, _flags, out, max_files=1).collect()}
    pos = {}
    for r in _rows(60):
        d = dt.datetime.fromtimestamp(r[3], dt.timezone.utc).strftime("%Y-%m-%d")
        pos.setdefault(d, []).append(r[6] % 2)
    assert got == {d: (sum(v) / len(v), 0.0) for d, v in pos.items()}


def test_scoring_stream_matches_batch_scoring(spark, tmp_out):
    from stancekit.ml.model import SentimentModel, fixed_logistic_model
    from stancekit.ml.vocabulary import vectorizer
    from stancekit.operators.corpus import scoring_corpus

    landing, out = tmp_out + "/landing", tmp_out + "/out"
    subs = spark.createDataFrame([("s1", "T", 3)], "id string, title string, score long")
    _land(spark, landing, _rows(12))
    schema = spark.read.parquet(landing).schema
    terms = ["body", "1", "body_1"]
    lr = fixed_logistic_model(spark, [0.3, -0.2, 1.0], -0.4, "positive")
    lr2 = fixed_logistic_model(spark, [-0.3, 0.2, 0.5], -0.1, "negative")
    model = SentimentModel.build(vectorizer(terms), [
        ({"prefix": "positive", "probability": "p_pos", "flag": "pos", "threshold": 0.2}, lr),
        ({"prefix": "negative", "probability": "p_neg", "flag": "neg", "threshold": 0.25}, lr2)])
    jobs.score_stream(spark, landing, schema, subs, model, out, max_files=1)
    _land(spark, landing, _rows(12, start=12))
    got = jobs.score_stream(spark, landing, schema, subs, model, out, max_files=1)
    want = model.score_terms(scoring_corpus(spark.createDataFrame(_rows(24), SCHEMA), subs))
    cols = ["id", "created_utc", "comment_score", "p_pos", "p_neg", "pos", "neg"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_thread_activity_counts_every_row(spark, tmp_out):
    landing, out = tmp_out + "/landing", tmp_out + "/out"
    subs = spark.createDataFrame([("s1", "T", 3)], "id string, title string, score long")
    _land(spark, landing, _rows(20))
    schema = spark.read.parquet(landing).schema
    exact = jobs.thread_activity_stream(spark, landing, schema, subs, _flags, out + "/a", max_files=1)
    assert exact.count() == 20
    assert exact.agg({"comment_rows": "sum"}).first()[0] == 20


def test_update_snapshots_keep_the_newest_rows(spark, tmp_out):
    root = tmp_out + "/updates"
    n = jobs.COMPACT_EVERY + 5
    for b in range(n):
        rows = [(f"d{k}", b * 10 + k) for k in range(3) if (b + k) % 2 == 0]
        jobs.write_updates(spark.createDataFrame(rows, "date string, rows bigint"), root, b, ["date"])
    assert jobs._committed_batches(spark, root + "/snapshots")
    got = {r["date"]: r["rows"] for r in jobs.latest_updates(spark, root, ["date"], "date string, rows bigint").collect()}
    want = {}
    for b in range(n):
        for k in range(3):
            if (b + k) % 2 == 0:
                want[f"d{k}"] = b * 10 + k
    assert got == want


class _NoModel:
    """Stands in for a saved model: no comment is positive or negative."""

    def score_terms(self, df):
        return df.drop("terms").withColumns({"p_pos": F.lit(0.0), "p_neg": F.lit(0.0), "pos": F.lit(0), "neg": F.lit(0)})


def test_one_large_file_is_scored_by_several_tasks(spark, tmp_out):
    landing, out = tmp_out + "/landing", tmp_out + "/out"
    subs = spark.createDataFrame([("s1", "T", 3)], "id string, title string, score long")
    _land(spark, landing, _rows(200))
    schema = spark.read.parquet(landing).schema
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        scored = jobs.score_stream(spark, landing, schema, subs, _NoModel(), out)
    finally:
        spark.conf.set(coalesce, before)
    assert scored.count() == 200
    assert len(scored.inputFiles()) > 1
