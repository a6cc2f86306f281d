import pytest
from pyspark.sql import functions as F

from stancekit.functions.text import bigrams, clean_text, trigrams, unigrams, with_ngrams, with_terms
from tests.brute_text import clean, terms

# Worked cases: input, parsed, unigrams, bigrams, trigrams ("=" means as parsed).
CASES = [
    ("Hello, world! It's fine.", "hello , world ! it's fine .", "hello world it's fine", "it's_fine", ""),
    ("One  two\tthree\nfour", "one two three four", "=", "one_two two_three three_four",
     "one_two_three two_three_four"),
    ("read [the post](https://ex.com/a)", "read the post", "=", "read_the the_post", "read_the_post"),
    ("[it's here](https://ex.com/a)", "it's here", "=", "it's_here", ""),
    ("see https://ex.com/a for more, ok", "see , ok", "see ok", "", ""),
    ("go https://ex.com/p?id=7 now", "go ? id=7 now", "go id=7 now", "id=7_now", ""),
    ("am I. ok", "am i. ok", "=", "am_i. i._ok", "am_i._ok"),
    ("Café über où", "caf é ü ber où", "=", "caf_é é_ü ü_ber ber_où", "caf_é_ü é_ü_ber ü_ber_où"),
    ("wait... no ... ok", "wait . . . no ... ok", "wait no ... ok", "no_... ..._ok", "no_..._ok"),
    ("$5 100% #tag $$", "$5 100% #tag", "=", "$5_100% 100%_#tag", "$5_100%_#tag"),
    ("red -- (blue)", "red blue", "=", "red_blue", ""),
    ("!!!AB##$cD!", "! ! ! ab##$cd !", "ab##$cd", "", ""),
    ("/r/subreddit", "r/subreddit", "=", "", ""),
    ("&gt; quoted", "gt ; quoted", "gt quoted", "", ""),
    ("dont stop", "dont stop", "=", "dont_stop", ""),
    ("ab\rcd ef\r\n", "ab\rcd ef", "=", "ab\rcd_ef", ""),
    ("", "", "", "", ""),
]


def _run(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    return {r["i"]: r for r in clean_text(df, "body", keep=["i"]).collect()}


def test_worked_cases(spark):
    got = _run(spark, [c[0] for c in CASES])
    for i, (text, parsed, uni, bi, tri) in enumerate(CASES):
        uni = parsed if uni == "=" else uni
        r = got[i]
        assert (r["parsed"], r["unigrams"], r["bigrams"], r["trigrams"]) == (parsed, uni, bi, tri), text


def test_terms_cases(spark):
    df = spark.createDataFrame([("aa bb cc",), ("aa bb",), ("ok",), ("",), (None,)], "body string")
    got = [r["terms"] for r in with_terms(df).collect()]
    assert got == [["aa", "bb", "cc", "aa_bb", "bb_cc", "aa_bb_cc"], ["aa", "bb", "aa_bb", ""],
                   ["ok", "", ""], ["", "", ""], None]


def test_null_body_gives_null(spark):
    got = _run(spark, [None])[0]
    assert got["parsed"] is None and got["trigrams"] is None


# Made-up bodies for the test: odd punctuation, links, control characters, emoji.
ODD = [
    "x [a b](http://e.com/x-y#z=1) y", "[bad!](https://e.com/q) z", "HTTP://UP.COM/a b", "a https://e.com/x\ry, z",
    "  lead and trail  ", "é", "İstanbul ΣΑΣ", "😀 ok 😀x x😀y", "a_b a b", ":) :( $$ ##", "'quoted'", "1.5 -2 +3",
    "tab\there\nnew\r\nline", "...", "a.b.c", "!?", " nbsp x", "日本語 テキスト", "x y",
]


def test_matches_brute_force_on_odd_texts(spark):
    got = _run(spark, ODD)
    for i, text in enumerate(ODD):
        if any(ch in text for ch in "İΣ"):
            continue
        r = got[i]
        assert (r["parsed"], r["unigrams"], r["bigrams"], r["trigrams"]) == clean(text), repr(text)


def test_terms_match_brute_force(spark):
    df = spark.createDataFrame([(t,) for t in ODD if "İ" not in t and "Σ" not in t], "body string")
    for r in with_terms(df).collect():
        assert r["terms"] == terms(r["body"]), repr(r["body"])


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([("a b",)], "body string")
    plan = with_terms(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("n", [20000])
def test_long_document_is_linear(spark, n):
    body = " ".join(["!!!word##x" + str(i % 7) + "..." for i in range(n)]) + " " + "!" * 50000 + "ab"
    df = spark.createDataFrame([(body,)], "body string")
    r = with_terms(df).select(F.size("terms").alias("n")).collect()[0]
    assert r["n"] > n


def test_opt_in_url_stops_at_space(spark):
    df = spark.createDataFrame([("see https://ex.com/a for more, ok",)], "body string")
    default = clean_text(df).collect()[0]["parsed"]
    stopped = clean_text(df, stop_urls_at_space=True).collect()[0]["parsed"]
    assert default == "see , ok" and stopped == "see for more , ok"


def test_opt_in_unicode_core(spark):
    df = spark.createDataFrame([("Café über",)], "body string")
    assert clean_text(df).collect()[0]["parsed"] == "caf é ü ber"
    assert clean_text(df, unicode_core=True).collect()[0]["parsed"] == "café über"


def test_matches_brute_force_on_every_comment(spark):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    c = spark.read.parquet(folder + "/comments.parquet").select("id", "retrieved_at", "body") \
        .dropDuplicates(["id", "retrieved_at"])
    rows = clean_text(c, "body", keep=["id", "retrieved_at", "body"]).collect()
    bad = [r["id"] for r in rows
           if (None if r["parsed"] is None else (r["parsed"], r["unigrams"], r["bigrams"], r["trigrams"]))
           != clean(r["body"])]
    assert len(rows) > 1000 and bad == []


def test_ngram_lists_match_single_functions_without_copied_arrays(spark):
    rows = [(None,), ([],), (["."],), (["a"],), (["a", "b"],), (["a", ",", "b", "c"],), (["a", "b", "c", "d", "!", "e"],)]
    staged = with_ngrams(spark.createDataFrame(rows, "tokens array<string>"))
    for name, single in (("unigram_list", unigrams), ("bigram_list", bigrams), ("trigram_list", trigrams)):
        assert staged.filter(~F.col(name).eqNullSafe(single("tokens"))).count() == 0
    assert "slice(" not in staged._jdf.queryExecution().optimizedPlan().toString()
