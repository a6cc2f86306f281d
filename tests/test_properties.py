"""Property tests: generated texts cleaned by Spark agree with the plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stancekit.functions.text import BOUNDARY_MARKS, clean_text
from tests.brute_text import clean

PIECES = st.sampled_from([
    " ", "  ", "\n", "\t", "\r", "a", "Zz", "it's", "#tag", "$5", "100%", "é", "ü", "日本", "😀", "...", ".", "!",
    "?", ",", ";", ":", "-", "(", ")", "[", "]", "_", "/", "/s", "&gt", "&gt;", "http://e.com/a", "https://x.org/p?q=1",
    "[link text](https://e.com/a-b)", "ab", "x1", "'", " ", " ",
])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=40, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_generated_texts_match_the_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string")
    got = {r["i"]: r for r in clean_text(df, "body", keep=["i"]).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r["parsed"], r["unigrams"], r["bigrams"], r["trigrams"]) == clean(t), repr(t)
        if "_" not in t:
            for gram in (r["bigrams"] + " " + r["trigrams"]).split(" "):
                assert not any(part in BOUNDARY_MARKS for part in gram.split("_") if gram)
