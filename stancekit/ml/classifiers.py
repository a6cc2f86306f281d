"""Training, cross-validation and evaluation of the sentiment classifiers.

Fitting is MLlib's distributed logistic regression (L-BFGS with tree
aggregation), so each iteration is one pass over the cached training vectors
on the executors; only coefficients and metrics reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancekit.functions.scalar import key_unit
from stancekit.ml.model import classifier_columns
from stancekit.operators.sampling import fold_column

DEFAULT_GRID = [1.0]
DEFAULT_FOLDS = 5
DEFAULT_MAX_ITER = 10
ROWS_PER_PARTITION = 20000


class OneClassFoldError(ValueError):
    """Cross-validation cannot give every fold both classes."""


@dataclass
class TrainedClassifier:
    name: str
    model: LogisticRegressionModel
    train_rows: int
    grid: list[float]
    mean_aucs: list[float]
    chosen: float

    @property
    def cv_auc(self) -> float:
        return self.mean_aucs[self.grid.index(self.chosen)]


def logistic(label: str, prefix: str, reg_param: float = 1.0, max_iter: int = DEFAULT_MAX_ITER) -> LogisticRegression:
    """Binary logistic regression with L2, intercept and standardised features."""
    return LogisticRegression(
        featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg_param,
        elasticNetParam=0.0, fitIntercept=True, standardization=True, family="binomial",
        **classifier_columns(prefix),
    )


def assign_folds(df: DataFrame, label: str, folds: int = DEFAULT_FOLDS, key: str = "comment_id",
                 salt: str | None = None) -> DataFrame:
    """Add ``fold`` by a seeded hash of the key, keeping both classes in every fold.

    Rows of one key share a fold. When the hash leaves a fold without one
    class (only likely for a rare class), that class's keys are dealt out
    round-robin in hash order instead. A fold that still has one class is an error.
    """
    salt = salt or f"fold-{label}"
    with_fold = df.withColumn("fold", fold_column(key, folds, salt))
    counts = with_fold.groupBy("fold", label).count().collect()
    present = {(r["fold"], r[label]) for r in counts}
    classes = {r[label] for r in counts}
    if len(classes) < 2:
        raise OneClassFoldError(f"training rows for {label} hold a single class")
    missing = sorted(c for c in classes if any((f, c) not in present for f in range(folds)))
    if not missing:
        return with_fold
    # A class that the hash leaves out of a fold has few keys, so numbering them is cheap.
    ids = with_fold.filter(F.col(label).isin(missing)).groupBy(key).agg(F.min(label).alias("__class"))
    w = Window.partitionBy("__class").orderBy(key_unit(F.col(key), salt), F.col(key))
    dealt = ids.select(key, ((F.row_number().over(w) - 1) % F.lit(folds)).cast("int").alias("__fold"))
    out = with_fold.join(dealt, key, "left").withColumn(
        "fold", F.coalesce(F.col("__fold"), F.col("fold"))).drop("__fold")
    full = out.groupBy("fold").agg(F.countDistinct(label).alias("classes")).filter("classes > 1").count()
    if full < folds:
        raise OneClassFoldError(f"{label}: too few keys of a class for {folds} folds")
    return out


def cross_validate(train: DataFrame, label: str, prefix: str, grid: list[float] | None = None,
                   folds: int = DEFAULT_FOLDS, max_iter: int = DEFAULT_MAX_ITER,
                   parallelism: int | None = None, fold_salt: str | None = None) -> TrainedClassifier:
    """k-fold selection of the regularisation by mean AUC, then a refit on all of ``train``.

    Every (fold, grid value) fit is an independent MLlib job, so they are
    submitted together from a thread pool and share the cluster; a fit's
    iterations are short jobs over few partitions, which alone would leave
    most cores idle. Ties in mean AUC go to the larger regularisation (the
    simpler model).
    """
    grid = sorted(grid or DEFAULT_GRID)
    data = assign_folds(train, label, folds, salt=fold_salt or f"fold-{prefix}").select("features", label, "fold")
    n = data.count()
    # Size the cached vectors to about ROWS_PER_PARTITION rows per task: small
    # label sets then run each iteration in a few tasks, large ones keep their
    # parallelism (the partition count is never raised).
    parts = max(1, min(data.rdd.getNumPartitions(), -(-n // ROWS_PER_PARTITION)))
    data = data.coalesce(parts).persist()
    data.count()
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=f"{prefix}_raw",
                                              metricName="areaUnderROC", numBins=0)

    def fold_auc(task):
        f, reg = task
        model = logistic(label, prefix, reg, max_iter).fit(data.filter(F.col("fold") != f))
        return evaluator.evaluate(model.transform(data.filter(F.col("fold") == f)))

    tasks = [(f, reg) for reg in grid for f in range(folds)]
    with ThreadPoolExecutor(max_workers=parallelism or min(len(tasks), 8)) as pool:
        aucs = list(pool.map(fold_auc, tasks))
    means = [sum(aucs[i * folds:(i + 1) * folds]) / folds for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (means[i], grid[i]))
    model = logistic(label, prefix, grid[best], max_iter).fit(data)
    data.unpersist()
    return TrainedClassifier(prefix, model, n, list(grid), means, grid[best])


def exact_auc(spark: SparkSession, scored: DataFrame, score: str, label: str) -> tuple[int, int, float | None]:
    """Positives, negatives and the exact area under the ROC curve (ties count one half).

    Uses MLlib's distributed ROC with no binning, whose trapezoid area equals
    the probability that a random positive scores above a random negative.
    """
    counts = scored.groupBy().agg(
        F.sum((F.col(label) == 1).cast("long")).alias("p"),
        F.sum((F.col(label) == 0).cast("long")).alias("n"),
    ).collect()[0]
    p, n = int(counts["p"] or 0), int(counts["n"] or 0)
    if p == 0 or n == 0:
        return p, n, None
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score,
                                       metricName="areaUnderROC", numBins=0)
    data = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return p, n, float(ev.evaluate(data))


def grouped_auc(scored: DataFrame, keys: list[str], score: str, label: str, ranges: int = 1000) -> DataFrame:
    """Rows, rows of class 1 and exact area under the ROC curve per group; NULL where a group has one class only.

    Equal scores are counted together first. Scores are then ranked within
    narrow ranges, and the ranges among each other, so no task sorts a group.
    """
    cut = F.floor(F.col(score) * ranges)
    points = scored.groupBy(*keys, cut.alias("__range"), F.col(score).alias("__score")).agg(
        F.sum(F.col(label).cast("long")).alias("__p"), F.sum(1 - F.col(label).cast("long")).alias("__n"))
    below = Window.partitionBy(*keys, "__range").orderBy("__score").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("__p") * (F.coalesce(F.sum("__n").over(below), F.lit(0)) + F.col("__n") / 2)
    per_range = points.withColumn("__won", won).groupBy(*keys, "__range").agg(*(F.sum(c).alias(c) for c in ("__p", "__n", "__won")))
    lower = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("__won") + F.col("__p") * F.coalesce(F.sum("__n").over(lower), F.lit(0))
    p, n = F.sum("__p"), F.sum("__n")
    return per_range.withColumn("__won", won).groupBy(*keys).agg(
        (p + n).alias("test_rows"), p.alias("target_rows"), F.when((p > 0) & (n > 0), F.sum("__won") / (p * n)).alias("auc"))


def calibration_bins(scored: DataFrame, prob: str, label: str, bins: int = 10) -> DataFrame:
    """Rows, mean probability and label rate per probability bin (p = 1.0 falls in the last bin)."""
    b = F.least(F.floor(F.col(prob) * F.lit(bins)).cast("int"), F.lit(bins - 1))
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(prob).alias("mean_p"),
        F.avg(F.col(label).cast("double")).alias("label_rate"),
    )


def weight_table(spark: SparkSession, terms: list[str], model: LogisticRegressionModel) -> DataFrame:
    """(term_index, weight) of a classifier as a DataFrame, for joining to the vocabulary."""
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(terms):
        raise ValueError("classifier weights do not match the vocabulary")
    return spark.createDataFrame(list(enumerate(coefs)), "term_index int, weight double")


def ranked_terms(vocab: DataFrame, weights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest (``up``) and smallest (``down``) weights, ties by term."""
    j = vocab.select("term", "term_index").join(weights, "term_index")
    up = j.orderBy(F.col("weight").desc(), F.col("term").asc()).limit(k)
    down = j.orderBy(F.col("weight").asc(), F.col("term").asc()).limit(k)
    wu = Window.orderBy(F.col("weight").desc(), F.col("term").asc())
    wd = Window.orderBy(F.col("weight").asc(), F.col("term").asc())
    return (
        up.select(F.lit("up").alias("direction"), F.row_number().over(wu).cast("int").alias("rank"), "term", "weight")
        .unionByName(down.select(F.lit("down").alias("direction"), F.row_number().over(wd).cast("int").alias("rank"),
                                 "term", "weight"))
    )
