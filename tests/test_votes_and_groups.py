"""Votes, copying authors, daily revisions and state terms against plain-Python versions. All rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stancekit.operators import copying, revisions, state_terms, votes

START = dt.datetime(2019, 2, 4, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def cast():
    """(comment, labeller, hours, dem, gop, djt), with changed votes, odd values and a labeller who always votes '0'."""
    rnd = random.Random(2)
    rows = []
    for i in range(60):
        truth = rnd.choice(["1", "0", "-1"])
        for who in rnd.sample("abcdef", rnd.randrange(1, 5)):
            vote = "0" if who == "f" else truth if rnd.random() < 0.8 else rnd.choice(["1", "0", "-1"])
            rows.append((f"c{i}", who, i, vote, rnd.choice([" 1", "1", "0", None]), "1" if who == "a" else None))
            if rnd.random() < 0.1:
                rows.append((f"c{i}", who, i + 1, "-1", "", None))
    return rows + rows[:9] + [("alone", "g", 1, None, None, "x")]


def table(spark, cast):
    return spark.createDataFrame([(i, w, START + dt.timedelta(hours=h), *v) for i, w, h, *v in cast],
                                 "Input_id string, labeller string, labelled_at timestamp, labeldem string, labelgop string, labeldjt string")


def final_votes(cast):
    """{target: {comment: {labeller: value}}} by each labeller's latest row."""
    last = {}
    for i, who, hours, *values in sorted(cast, key=lambda r: r[2]):
        last[i, who] = values
    out = {t: defaultdict(dict) for t in ("dem", "gop", "djt")}
    for (i, who), values in last.items():
        for t, v in zip(out, values):
            out[t][i][who] = v if v in ("1", "0", "-1") else None
    return out


def test_labeller_quality(spark, cast):
    got = {(r["labeller"], r["target"]): tuple(r)[2:] for r in votes.labeller_quality(table(spark, cast)).collect()}
    assert len(got) == 7 * 3
    for target, items in final_votes(cast).items():
        for who in "abcdefg":
            own = [item[who] for item in items.values() if who in item]
            pairs = [(item[who], v) for item in items.values() if item.get(who) for w, v in item.items() if w != who and v]
            n, made = len(pairs), got[who, target]
            assert made[:3] == (sum(v is not None for v in own), own.count(None), n)
            if not n:
                assert made[3:] == (None, None)
                continue
            mine, theirs = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
            assert made[3] == pytest.approx(sum(a == b for a, b in pairs) / n)
            assert made[4] == pytest.approx(sum(mine[v] / n * theirs[v] / n for v in ("1", "0", "-1")))
    assert got["f", "dem"][2] > 10 and any(v[2] for k, v in got.items() if k[1] == "gop")


def test_who_always_votes_the_same_agrees_by_chance(spark):
    rnd = random.Random(1)
    rows = [(f"c{i}", who, i, "0" if who == "f" else rnd.choice(["0", "1"]), None, None) for i in range(20) for who in "af"]
    got = {r["labeller"]: r for r in votes.labeller_quality(table(spark, rows)).filter("target = 'dem'").collect()}
    assert got["f"]["agreement"] == pytest.approx(got["f"]["chance"])


def test_consensus(spark, cast):
    rounds, classes = 4, ["1", "0", "-1"]
    made = votes.consensus_labels(table(spark, cast), rounds)
    got = {(r["Input_id"], r["target"]): r for r in made.collect()}
    count = 0
    for target, items in final_votes(cast).items():
        items = {i: {w: v for w, v in item.items() if v} for i, item in items.items() if any(item.values())}
        q = {i: {c: sum(v == c for v in item.values()) / len(item) for c in classes} for i, item in items.items()}
        for _ in range(rounds):
            share = {c: sum(x[c] for x in q.values()) / len(q) for c in classes}
            seen = defaultdict(float)
            for i, item in items.items():
                for who, v in item.items():
                    for c in classes:
                        seen[who, c, v] += q[i][c]
                        seen[who, c] += q[i][c]
            new = {i: {c: share[c] * math.prod((1 + seen[w, c, v]) / (3 + seen[w, c]) for w, v in item.items()) for c in classes}
                   for i, item in items.items()}
            q = {i: {c: x[c] / sum(x.values()) for c in classes} for i, x in new.items()}
        for i, x in q.items():
            r, count = got[i, target], count + 1
            label = next(c for c in ("0", "1", "-1") if x[c] >= max(x.values()) - 1e-9)
            assert (r["votes"], r["label"]) == (len(items[i]), label) and r["confidence"] == pytest.approx(x[label])
    assert count == len(got)
    labels = votes.as_label_table(made)
    assert labels.columns == ["Input_id", "labeldem", "labelgop", "labeldjt"]
    assert {r["Input_id"]: r["labeldem"] for r in labels.collect()} == {i: got[i, "dem"]["label"] if (i, "dem") in got else None
                                                                       for i in {k[0] for k in got}}


@pytest.mark.parametrize("seconds", [10, 1])
def test_copying_authors(spark, seconds):
    rnd = random.Random(seconds)
    texts = ["one two three four five", "Six seven eight nine ten eleven", "too short", None, "lone words that nobody else has posted"]
    rows = [(f"i{k}", rnd.choice(texts[:4]), rnd.choice([*"abcdefghij", "[deleted]", None]), rnd.randrange(250)) for k in range(60)]
    rows += [("x", texts[4], "a", 5), ("y", texts[4], "a", 5), ("z", texts[4], "zz", 16)]
    match = lambda p, r: (p[1] == r[1] and p[1] not in (None, "too short") and p[2] != r[2] and abs(p[3] - r[3]) <= seconds
                          and not {None, "[deleted]"} & {p[2], r[2]})
    group, copied = {r[2]: r[2] for r in rows}, Counter()
    for p in rows:
        found = [r for r in rows if match(p, r)]
        copied[p[2]] += bool(found)
        for r in found:
            old, new = sorted((group[p[2]], group[r[2]]), reverse=True)
            group = {k: new if g == old else g for k, g in group.items()}
    want = {(a, group[a], sum(group[b] == group[a] for b in group if copied[b]), n) for a, n in copied.items() if n}
    comments = spark.createDataFrame(rows, "id string, body string, author string, created_utc long").repartition(3)
    assert {tuple(r) for r in copying.copying_author_groups(comments, seconds=seconds).collect()} == want and want


def test_copying_authors_reads_each_comment_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(body):
        read.add(1)
        return body

    rows = [(f"i{k}", f"one two three four five {'same' if k < 4 else k}", f"a{k}", k) for k in range(20)]
    comments = spark.createDataFrame(rows, "id string, body string, author string, created_utc long")
    found = copying.copying_author_groups(comments.withColumn("body", F.udf(counted)("body").alias("body")))
    assert {r["author"] for r in found.collect()} == {"a0", "a1", "a2", "a3"}
    assert read.value == len(rows)


def test_daily_revisions_equal_full_reports(spark):
    rnd = random.Random(6)
    day = 86400
    rows = []
    for k in range(40):
        created = rnd.randrange(3)
        for _ in range(rnd.randrange(1, 4)):
            # Some versions move to another day, turn into a quote or lose their thread.
            date = created if rnd.random() < 0.9 else rnd.randrange(3)
            body, link = rnd.choice(["text", "text", "&gt quote", "so true /s", None]), rnd.choice(["t3_a", "t3_a", "t3_b", "t3_x", None])
            rows.append((f"i{k}", body, link, date * day + 5, created * day + rnd.randrange(4 * day), k % 2, int(k % 3 == 0)))
    rows = list({(r[0], r[4]): r for r in rows}.values())
    want = {}
    for date, as_of in {(r[3] // day, r[4] // day) for r in rows}:
        last = {}
        for r in sorted(rows, key=lambda r: r[4]):
            if r[4] // day <= as_of:
                last[r[0]] = r
        kept = [r for r in last.values() if r[3] // day == date and r[1] == "text" and r[2] in ("t3_a", "t3_b")]
        n = len(kept)
        want[f"1970-01-0{date + 1}", f"1970-01-0{as_of + 1}"] = (
            n, *(pytest.approx(sum(r[c] for r in kept) / n) if n else None for c in (5, 6)))
    scored = spark.createDataFrame([(*r[:4], dt.datetime.fromtimestamp(r[4], dt.timezone.utc), *r[5:]) for r in rows + rows[:5]],
                                   "id string, body string, link_id string, created_utc long, retrieved_at timestamp, pos int, neg int")
    threads = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in revisions.daily_rate_revisions(scored, threads).collect()}
    assert got == want


def test_state_terms(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["Texas", "Ohio", "Maine", "texas", None]), [rnd.choice("abcdefgh") for _ in range(6)] + [""]) for _ in range(80)]
    used = {s: Counter(w for state, terms in rows if state == s for w in terms if w) for s in ("Texas", "Ohio", "Maine")}
    every, size = sum(used.values(), Counter()), sum(map(Counter.total, used.values()))
    got = defaultdict(list)
    for r in state_terms.distinctive_state_terms(spark.createDataFrame(rows, "author_flair_text string, terms array<string>"), 5, 10).collect():
        got[r["state"]].append((r["rank"], r["term"], r["occurrences"], r["z"]))
    for state, counts in used.items():
        n, scores = counts.total(), []
        for w, y in counts.items():
            a, other = 10 * every[w] / size, every[w] - y
            odds = math.log((y + a) / (n + 10 - y - a)) - math.log((other + a) / (size - n + 10 - other - a))
            scores.append((-odds / math.sqrt(1 / (y + a) + 1 / (other + a)), w, y))
        assert sorted(got[state]) == [(i + 1, w, y, pytest.approx(-z)) for i, (z, w, y) in enumerate(sorted(scores)[:5])]
