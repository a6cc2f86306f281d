"""Raw lines, CSV reports, folds and near copies on hand-made cases."""

import random

import pytest
from pyspark.sql import functions as F

from stancekit.ml.classifiers import OneClassFoldError, assign_folds
from stancekit.operators import near_duplicates
from stancekit.operators.components import connected_components
from stancekit.operators.near_duplicates import near_duplicate_clusters
from stancekit.sources.files import read_report, reader_for, write_report


def test_report_text_comes_back_unchanged(spark, tmp_out):
    texts = ["plain", " outer spaces ", "two\nlines", "cr\r\nlf", 'a "quoted" word', '"', "back\\slash", "\\", "a,b", "", None]
    rows = list(enumerate(texts))
    write_report(spark.createDataFrame(rows, "n int, title string"), tmp_out + "/r.csv")
    assert sorted(map(tuple, read_report(spark, tmp_out + "/r.csv", "n int, title string").collect())) == rows


def test_other_file_types_are_errors():
    assert (reader_for("x/a.bz2"), reader_for("x/b.csv")) == ("json", "csv")
    for name in ("a.json", "a.jsonl", "a.parquet", "a"):
        with pytest.raises(ValueError, match=name):
            reader_for(name)


def test_no_fold_has_one_class_without_an_error(spark):
    rnd = random.Random(4)
    for trial in range(6):
        rows = [(f"k{trial}-{i}", int(i < 6)) for i in range(6 + rnd.randrange(5, 10))]
        out = assign_folds(spark.createDataFrame(rows, "comment_id string, y int"), "y", 5)
        assert {r["n"] for r in out.groupBy("fold").agg(F.countDistinct("y").alias("n")).collect()} == {2}
        assert out.count() == len(rows) and out.select("fold").distinct().count() == 5
    few = spark.createDataFrame([(str(i), int(i < 3)) for i in range(20)], "comment_id string, y int")
    with pytest.raises(OneClassFoldError):
        assign_folds(few, "y", 5)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 5), (300, 299)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)} | {200: 200, 299: 299, 300: 299}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edited_copies_are_clustered(spark):
    words = [f"w{i}" for i in range(60)]
    edited = words[:59] + ["other"]
    docs = [("a", words), ("b", words), ("c", edited), ("d", [f"x{i}" for i in range(60)])]
    got = near_duplicate_clusters(spark.createDataFrame(docs, "id string, toks array<string>"), "id", "toks")
    assert sorted(map(tuple, got.collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_near_copies_unlike_the_first_of_their_bucket_are_linked(spark, monkeypatch):
    signatures = {"a": [1, 1, 20, 21, 22, 23, 24, 25], "b": [1, 1, 3, 30, 3, 31, 3, 32], "c": [1, 1, 3, 33, 3, 34, 3, 35],
                  "d": [1, 1, 5, 50, 5, 51, 5, 52], "e": [1, 1, 5, 53, 5, 54, 5, 55], "f": [1, 1, 60, 61, 62, 63, 64, 65]}
    rows = spark.createDataFrame(list(signatures.items()), "id string, sig array<long>")
    monkeypatch.setattr(near_duplicates, "signatures", lambda *_: rows)
    docs = spark.createDataFrame([(k, [k]) for k in signatures], "id string, toks array<string>")
    got = near_duplicates.near_duplicate_clusters(docs, "id", "toks", hashes=8, bands=4, threshold=0.5)
    assert {r["id"]: r["cluster"] for r in got.collect()} == {"b": "b", "c": "b", "d": "d", "e": "d"}
