import os

import pytest
from pyspark.sql import functions as F

from stancekit.operators.sampling import sample_by_key, split_assignment
from stancekit.session import list_files
from stancekit.sources.files import (
    complete_version, export_report, load_cached, materialize, read_report, reader_for, report_part_files,
)


def test_sample_is_partition_independent(spark):
    df = spark.createDataFrame([(f"id{i}", i) for i in range(3000)], "id string, v int")
    a = sorted(r["id"] for r in sample_by_key(df.repartition(1), "id", 0.1).collect())
    b = sorted(r["id"] for r in sample_by_key(df.repartition(17), "id", 0.1).collect())
    assert a == b and 200 < len(a) < 400


def test_splits_are_disjoint_and_complete(spark):
    df = spark.createDataFrame([(f"c{i % 500}",) for i in range(800)], "comment_id string")
    s = split_assignment(df)
    assert s.count() == 1000
    per = s.groupBy("comment_id", "classifier").agg(F.countDistinct("split").alias("n")).collect()
    assert all(r["n"] == 1 for r in per)


# Made-up raw dump lines for the test, including deliberately broken ones.
LINES = [
    ('{"id":"a","body":"x\\u00e9\\n","score":5,"created_utc":1546300000,"retrieved_on":1546300001,"edited":false}',
     None),
    ('  {"id":"b","score":"12"}   ', "bad_type"),
    ('{"id":"c","created_utc":1.5e9}', "bad_type"),
    ('{"id":5}', "missing_id"),
    ('{"body":"no id"}', "missing_id"),
    ('{"id":"d", "body": "trunc', "unparsable"),
    ('[1, 2]', "unparsable"),
    ('', "blank"),
    ('   ', "blank"),
    ('{"id":"e","edited":1546300000,"extra":{"nested":[1]}}', None),
]


def test_reader_choice_and_unknown_extension():
    assert reader_for("/x/comments.json.bz2") == "json"
    assert reader_for("/x/labels.csv") == "csv"
    with pytest.raises(ValueError, match="dump.xml"):
        reader_for("/x/dump.xml")


def test_load_cached_builds_once_and_ignores_half_written(spark, tmp_out):
    src = tmp_out + "/labels.csv"
    spark.createDataFrame([("a", "1"), ("b", None)], "Input_id string, labeldjt string") \
        .repartition(1).write.option("header", True).csv(src)
    copy = tmp_out + "/copy"
    os.makedirs(copy + "/v-half", exist_ok=True)
    df = load_cached(spark, src, copy)
    assert sorted((r["Input_id"], r["labeldjt"]) for r in df.collect()) == [("a", "1"), ("b", None)]
    first = complete_version(spark, copy)
    assert first and "v-half" not in first
    load_cached(spark, src, copy)
    assert complete_version(spark, copy) == first


def test_materialize_reuses_complete_copy(spark, tmp_out):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    materialize(spark, build, tmp_out + "/t")
    materialize(spark, build, tmp_out + "/t")
    assert len(calls) == 1
    parts = [p for p in list_files(spark, complete_version(spark, tmp_out + "/t")) if p.endswith(".parquet")]
    assert parts and all(p.endswith(".zstd.parquet") for p in parts)


def test_report_is_one_csv_file_and_round_trips(spark, tmp_out):
    df = spark.createDataFrame([("2019-01-01", 0.1 + 0.2, 1 / 3), ("2019-01-02", None, 0.0)],
                               "date string, Positive double, Negative double")
    path = tmp_out + "/time_data.csv"
    schema = "date string, Positive double, Negative double"
    export_report(spark, df, path, schema)
    back = export_report(spark, df, path, schema)
    assert len(report_part_files(spark, path)) == 1
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted((tuple(r) for r in df.collect()), key=str)
    assert read_report(spark, path, schema).count() == 2
