import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from stancekit.plans.ingest import ingest_raw_inputs
from stancekit.sources.files import complete_version


def test_raw_inputs_ingest_once_then_reuse(spark, tmp_out):
    comments = spark.createDataFrame([("a", "x", 1), ("a", "x", 1), ("b", None, 2)], "id string, body string, score long")
    comments.write.option("compression", "bzip2").json(tmp_out + "/comments.json.bz2")
    spark.createDataFrame([("a", "1"), ("b", "")], "Input_id string, labeldjt string").repartition(1) \
        .write.option("header", True).csv(tmp_out + "/labels.csv")
    sources = {"comments": tmp_out + "/comments.json.bz2", "sentiment_labels": tmp_out + "/labels.csv"}
    got = dict(ingest_raw_inputs(spark, sources, tmp_out + "/copies", {"comments": comments.schema}).collect())
    assert got == {"comments": 3, "sentiment_labels": 2}
    copies = {n: complete_version(spark, f"{tmp_out}/copies/{n}") for n in sources}
    again = dict(ingest_raw_inputs(spark, sources, tmp_out + "/copies", {"comments": comments.schema}).collect())
    assert again == got and copies == {n: complete_version(spark, f"{tmp_out}/copies/{n}") for n in sources}
    labels = spark.read.parquet(copies["sentiment_labels"])
    assert dict((f.name, f.dataType.simpleString()) for f in labels.schema.fields) == {
        "Input_id": "string", "labeldjt": "string"}
    with pytest.raises(ValueError, match="dump.xml"):
        ingest_raw_inputs(spark, {"x": tmp_out + "/dump.xml"}, tmp_out + "/copies")


def _flags(df):
    return df.withColumns({"pos": (F.col("comment_score") > 0).cast("int"), "neg": F.lit(0)})
