"""The whole corpus pipeline on a small table. All texts are made up for the tests."""

import random

import corpus_pipeline
from stancekit.llm.storage import stored


def test_stages_take_effect(spark, tmp_path):
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choice(["the", "river", "of", "stone", "and", "a", "cloud", "to", "hill", "that"]) + rnd.choice(
        ["", "s", "ed", "ing"]) * (i % 3 == 0) + (f" name{rnd.randrange(5000)}" if i % 2 else "") for i in range(n))
    leak, first = prose(40), prose(90)
    texts = [f"Shared menu line\n{prose(80)}." for _ in range(12)] + [first + ".", first + " more.", f"{prose(50)} {leak} {prose(50)}.", None, "short"]
    spark.createDataFrame([(i, t, -i) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "pipeline-test")
        assert docs.columns == ["doc_id", "text", "n_lines"]
        rows = docs.collect()
        assert all(r["n_lines"] == -r["doc_id"] for r in rows)
        seen.append({r["doc_id"] for r in rows})
    assert seen == [set(range(15)), set(range(15)), set(range(15)) - {13}, set(range(13))]
    assert not any("menu" in r["text"] for r in rows)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(13))
