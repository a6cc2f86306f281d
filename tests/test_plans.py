"""Plan shape checks: no Python evaluation in the hot path, pruning and pushdown reach the scan."""

import os

from pyspark.sql import functions as F

from stancekit.operators import near_duplicates
from stancekit.operators.corpus import scoring_corpus
from stancekit.operators.near_duplicates import near_duplicate_clusters
from stancekit.operators.rates import daily_rates
from stancekit.plans import tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_corpus_plan_is_jvm_only_and_prunes_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    c = spark.read.parquet(folder + "/comments.parquet")
    s = spark.read.parquet(folder + "/submissions.parquet")
    plan = _plan(scoring_corpus(c, s))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "subreddit" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_report_plan_pushes_not_null_and_uses_partial_aggregation(spark):
    folder = os.path.join(data_root(), "sf0.01")
    c = spark.read.parquet(folder + "/comments.parquet")
    s = spark.read.parquet(folder + "/submissions.parquet")
    scored = scoring_corpus(c, s, with_terms_col=False).withColumns({"pos": F.lit(1), "neg": F.lit(0)})
    plan = _plan(daily_rates(scored))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(body)" in pushed and "ReadSchema: struct<body:string,link_id:string,created_utc:bigint>" in plan
    assert "partial_avg" in plan


def test_model_scoring_plan_has_no_python(spark):
    from stancekit.ml.model import SentimentModel, fixed_logistic_model
    from stancekit.ml.vocabulary import vectorizer

    lr = fixed_logistic_model(spark, [0.5, -0.5], 0.0, "positive")
    model = SentimentModel.build(vectorizer(["a", "b"]), [
        ({"prefix": "positive", "probability": "p_pos", "flag": "pos", "threshold": 0.2}, lr)])
    df = spark.createDataFrame([("x", "a b c")], "id string, body string")
    plan = _plan(model.score_text(df))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_texts_are_signed_in_as_many_tasks_as_a_shuffle_has(spark, tmp_path, monkeypatch):
    signed = []

    def watched(docs, *args):
        signed.append(docs.rdd.getNumPartitions())
        return near_duplicate_clusters(docs, *args)

    monkeypatch.setattr(near_duplicates, "near_duplicate_clusters", watched)
    text = "one text of a few words posted twice"
    rows = [("a", 1, text), ("a", 1, text), ("a", 2, text), ("b", 1, text), ("c", 1, "other words"), ("d", 1, None)]
    spark.createDataFrame(rows, "id string, s long, body string").select("id", F.timestamp_seconds("s").alias("retrieved_at"), "body") \
        .write.parquet(f"{tmp_path}/comments.parquet")
    got = tables.near_duplicate_clusters(spark, str(tmp_path)).select("id", F.unix_seconds("retrieved_at"), "cluster_size")
    assert sorted(map(tuple, got.collect())) == [("a", 1, 3), ("a", 2, 3), ("b", 1, 3)]
    assert signed == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
