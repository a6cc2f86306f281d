"""Repeatable sampling, train/test splits and cross-validation folds by key hash.

``DataFrame.sample`` and ``randomSplit`` depend on partitioning and task
order, so a rerun or a retried task can pick different rows. Here every
decision is a pure function of a salted key (:func:`key_unit`), evaluated
row by row with no shuffle: all rows of one key go the same way, on any
cluster, and salts keep the sample, the splits and the folds independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancekit.functions.scalar import key_unit


def sample_by_key(df: DataFrame, key: str | None = "id", fraction: float = 0.02, salt: str = "sample",
                  seed: int = 42) -> DataFrame:
    """Keep rows whose ``u(salt:key)`` is below ``fraction``; 1.0 keeps everything.

    Without a key column, Spark's seeded Bernoulli sample is used; it is
    repeatable only for the same input partitioning.
    """
    if fraction >= 1.0:
        return df
    if key is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return df.filter(key_unit(F.col(key), salt) < F.lit(float(fraction)))


def split_salt(classifier: str) -> str:
    return f"split-{classifier}"


def split_column(key: str, classifier: str, train_weight: float = 0.5):
    """``'train'`` when ``u('split-<classifier>:' || key) < train_weight``, else ``'test'``."""
    return F.when(key_unit(F.col(key), split_salt(classifier)) < F.lit(float(train_weight)), F.lit("train")) \
        .otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str | None, classifier: str, train_weight: float = 0.5, seed: int = 42):
    """The (train, test) halves of ``df`` for one classifier.

    Without a key column, Spark's seeded ``randomSplit`` is used.
    """
    if key is None:
        train, test = df.randomSplit([train_weight, 1.0 - train_weight], seed)
        return train, test
    u = key_unit(F.col(key), split_salt(classifier))
    return df.filter(u < F.lit(float(train_weight))), df.filter(u >= F.lit(float(train_weight)))


def split_assignment(training: DataFrame, classifiers=("positive", "negative"),
                     train_weight: float = 0.5) -> DataFrame:
    """One row per (comment_id, classifier) with its ``split``."""
    ids = training.select("comment_id").distinct()
    parts = [
        ids.select("comment_id", F.lit(c).alias("classifier"),
                   split_column("comment_id", c, train_weight).alias("split"))
        for c in classifiers
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_column(key: str, folds: int, salt: str = "fold"):
    """Fold number in [0, folds) from the salted key hash."""
    return F.least(F.floor(key_unit(F.col(key), salt) * F.lit(folds)).cast("int"), F.lit(folds - 1))
