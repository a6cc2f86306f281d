import math

import pytest
from pyspark.ml.functions import vector_to_array

from stancekit.ml.classifiers import OneClassFoldError, assign_folds, cross_validate, exact_auc
from stancekit.ml.model import ModelMismatchError, SentimentModel, check_model, fixed_logistic_model, load_model
from stancekit.ml.vocabulary import (
    EmptyVocabularyError, fit_vocabulary, presence_pairs, term_statistics, vectorizer, vocabulary_terms,
)
from stancekit.operators.sampling import split_column


def test_min_docs_counts_rows_not_occurrences(spark):
    rows = [(f"r{i}", ["common"]) for i in range(10)] + [(f"s{i}", ["busy"] * 50) for i in range(9)]
    df = spark.createDataFrame(rows, "comment_id string, terms array<string>")
    v = fit_vocabulary(df, 10).collect()
    assert [(r["term"], r["doc_count"], r["occurrences"], r["term_index"]) for r in v] == [("common", 10, 10, 0)]


def test_vocabulary_order_and_ties(spark):
    rows = [(f"r{i}", ["b", "a", "c", "c"]) for i in range(10)]
    v = fit_vocabulary(spark.createDataFrame(rows, "comment_id string, terms array<string>"), 10, max_size=2)
    assert [(r["term"], r["term_index"]) for r in v.orderBy("term_index").collect()] == [("c", 0), ("a", 1)]


def test_term_statistics_do_not_depend_on_partitioning(spark):
    rows = [(f"r{i}", [f"t{i % 7}", f"t{i % 3}", "x", "x"]) for i in range(200)]
    df = spark.createDataFrame(rows, "comment_id string, terms array<string>")
    a = sorted(tuple(r) for r in term_statistics(df.repartition(1)).collect())
    b = sorted(tuple(r) for r in term_statistics(df.repartition(13)).collect())
    assert a == b


def test_empty_vocabulary_is_an_error(spark):
    df = spark.createDataFrame([("a", ["x"])], "comment_id string, terms array<string>")
    with pytest.raises(EmptyVocabularyError):
        vocabulary_terms(fit_vocabulary(df, 10))


def test_presence_is_binary_and_ignores_unknown(spark):
    vocab = spark.createDataFrame([("known", 0)], "term string, term_index int")
    docs = spark.createDataFrame([("d", ["known", "known", "known", "other"])], "id string, terms array<string>")
    assert [tuple(r) for r in presence_pairs(docs, vocab, ["id"]).collect()] == [("d", 0, 1.0)]
    v = vectorizer(["known"]).transform(docs).collect()[0]["features"]
    assert v.size == 1 and list(v.indices) == [0] and list(v.values) == [1.0]


def _planted(spark, n=300):
    # Made-up training rows for the test: filler words plus one planted signal word per class.
    rows = []
    for i in range(n):
        filler = [f"w{(i * 7 + j) % 40}" for j in range(6)]
        if i % 3 == 0:
            rows.append((f"c{i}", filler + ["great"], 1, 0))
        elif i % 3 == 1:
            rows.append((f"c{i}", filler + ["awful"], 0, 1))
        else:
            rows.append((f"c{i}", filler, 0, 0))
    return spark.createDataFrame(rows, "comment_id string, terms array<string>, positive int, negative int")


def test_planted_signal_gives_high_holdout_auc(spark):
    data = _planted(spark)
    terms = vocabulary_terms(fit_vocabulary(data, 10))
    feats = vectorizer(terms).transform(data)
    trained = []
    for name in ("positive", "negative"):
        train = feats.filter(split_column("comment_id", name) == "train")
        test = feats.filter(split_column("comment_id", name) == "test")
        tc = cross_validate(train, name, name, [0.01, 1.0], folds=3)
        scored = tc.model.transform(test).withColumn("p", vector_to_array(f"{name}_probability")[1])
        _, _, auc = exact_auc(spark, scored, "p", name)
        assert auc > 0.95
        trained.append(({"prefix": name, "probability": f"p_{name}", "flag": name + "_flag", "threshold": 0.5},
                        tc.model))
    model = SentimentModel.build(vectorizer(terms), trained)
    check_model(model)


def test_save_load_scores_equal_and_mismatch_is_an_error(spark, tmp_out):
    data = _planted(spark, 150)
    terms = vocabulary_terms(fit_vocabulary(data, 10))
    vec = vectorizer(terms)
    lr = fixed_logistic_model(spark, [0.1 * (i % 5) for i in range(len(terms))], -0.5, "positive")
    model = SentimentModel.build(vec, [({"prefix": "positive", "probability": "p_pos", "flag": "pos",
                                         "threshold": 0.2}, lr)])
    path = tmp_out + "/model"
    model.save(spark, path)
    loaded = load_model(spark, path)
    before = {r["comment_id"]: r["p_pos"] for r in model.score_terms(data).collect()}
    after = {r["comment_id"]: r["p_pos"] for r in loaded.score_terms(data).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-12 for k in before)
    bad = SentimentModel.build(vectorizer(terms + ["extra"]), [({"prefix": "positive", "probability": "p_pos",
                                                                  "flag": "pos", "threshold": 0.2}, lr)])
    with pytest.raises(ModelMismatchError):
        check_model(bad)


def test_scores_equal_sigmoid_of_weights(spark):
    terms = ["aa", "bbb", "cccc"]
    weights = [0.5, -1.0, 2.0]
    lr = fixed_logistic_model(spark, weights, -1.5, "fixed")
    model = SentimentModel.build(vectorizer(terms), [({"prefix": "fixed", "probability": "p", "flag": "f",
                                                       "threshold": 0.5}, lr)])
    docs = spark.createDataFrame([("1", ["aa", "aa", "cccc", "zz"]), ("2", ["zz"])], "id string, terms array<string>")
    got = {r["id"]: r["p"] for r in model.score_terms(docs).collect()}
    assert got["1"] == pytest.approx(1 / (1 + math.exp(-(-1.5 + 0.5 + 2.0))), abs=1e-12)
    assert got["2"] == pytest.approx(1 / (1 + math.exp(1.5)), abs=1e-12)


def test_one_class_fold_is_an_error(spark):
    rows = [(f"c{i}", 1 if i < 2 else 0) for i in range(50)]
    df = spark.createDataFrame(rows, "comment_id string, positive int")
    with pytest.raises(OneClassFoldError):
        assign_folds(df, "positive", 5)


def test_rare_class_is_dealt_into_every_fold(spark):
    rows = [(f"c{i}", 1 if i < 5 else 0) for i in range(200)]
    folds = assign_folds(spark.createDataFrame(rows, "comment_id string, positive int"), "positive", 5)
    per = {(r["fold"], r["positive"]) for r in folds.groupBy("fold", "positive").count().collect()}
    assert all((f, c) in per for f in range(5) for c in (0, 1))


def test_exact_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "s double, y int")
    p, n, auc = exact_auc(spark, df, "s", "y")
    assert (p, n) == (2, 2) and auc == pytest.approx((1 + 1 + 1 + 0.5) / 4)
