"""Topics, ageing, label checks and purging on small invented comments."""

import random
from datetime import datetime, timezone

from stancekit.ml.classifiers import grouped_auc
from stancekit.ml.model import SentimentModel, fixed_logistic_model
from stancekit.ml.vocabulary import vectorizer


def test_auc_per_group_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([0.1, 0.1004, 0.5, 1.0, round(rng.random(), 4)]), int(rng.random() < 0.4)) for g in "ab" for _ in range(150)]
    rows += [("one class", 0.3, 1), ("one class", 0.4, 1)]
    got = {r["g"]: r for r in grouped_auc(spark.createDataFrame(rows, "g string, p double, y int"), ["g"], "p", "y").collect()}
    for g in "ab":
        ones, zeros = ([p for k, p, y in rows if k == g and y == c] for c in (1, 0))
        won = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert abs(got[g]["auc"] - won / len(ones) / len(zeros)) < 1e-12 and got[g]["target_rows"] == len(ones)
    assert got["one class"]["auc"] is None and got["one class"]["test_rows"] == 2


def _model(spark, outputs):
    """Flags 'good' with p = 0.5 and 'fine' with p just above 0.2; all else stays near 0.12."""
    return SentimentModel.build(vectorizer(["good", "fine"]), [
        ({"prefix": n, "probability": p, "flag": f, "threshold": 0.2}, fixed_logistic_model(spark, [2.0, 0.65], -2.0, n)) for n, p, f in outputs])
