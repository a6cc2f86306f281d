"""Whitens embeddings along their leading principal components.

The components come from the covariance matrix, whose size depends on the
vectors' length alone, by spectrum slicing: the signs of an LDL' factorisation
of the matrix, shifted by some value, tell how many eigenvalues lie above that
value. Halving by these counts isolates one leading eigenvalue after another,
Rayleigh quotient iteration finds it to full precision with its vector, and two
more counts certify its number.

Entries are scaled by 256 and rounded down, so sums are exact. A vector that
occurs many times counts once in all statistics. Rows whose vector is NULL or
holds a NULL, infinite or NaN entry are left out, and so are rows whose vector
is not of the most common length. Ids are not looked at: they may repeat or be
NULL. Where the vectors do not vary, whitened values are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancekit.llm.storage import stored

SCALE = 256
COMPONENTS = 4
# A block of a symmetric factorisation is a single entry where that is at least this share of the largest one.
PIVOT_SHARE = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``value``: the positive signs of D in an LDL' factorisation."""
    rest, above = matrix - value * np.eye(len(matrix)), 0
    while len(rest) and rest.any():
        diagonal = np.abs(np.diagonal(rest))
        i = int(diagonal.argmax())
        p, q = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if diagonal[i] >= PIVOT_SHARE * abs(rest[p, q]):
            block, above = [i], above + int(rest[i, i] > 0)
        else:
            block, above = [p, q], above + 1      # such a block has one eigenvalue of each sign
        others = np.delete(np.arange(len(rest)), block)
        side = rest[np.ix_(others, block)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(block, block)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _isolate(matrix: np.ndarray, number: int, low: float, high: float, width: float) -> tuple[float, float]:
    """Narrow an interval down to the eigenvalue of this number, or to ``width`` where several are as good as equal."""
    below, above = len(matrix), 0
    while (below, above) != (number, number - 1) and high - low > width:
        middle = (low + high) / 2
        count = eigenvalues_above(matrix, middle)
        if count >= number:
            low, below = middle, count
        else:
            high, above = middle, count
    return low, high


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` with its unit vector, at right angles to those found before."""

    def direction(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    vector = direction(np.random.default_rng(len(found)).standard_normal(len(matrix)))
    best = (np.inf, shift, vector)
    for turn in range(60):
        error = np.linalg.norm(matrix @ vector - shift * vector)
        if turn > 3 and error >= best[0]:
            break
        best = min(best, (error, shift, vector), key=lambda x: x[0])
        try:
            vector = direction(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:
            vector = direction(np.linalg.solve(matrix - (shift + tiny) * np.eye(len(matrix)), vector))
        if turn > 1:
            shift = vector @ matrix @ vector
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix in falling order, and their unit vectors as rows.

    Eigenvalues that are zero but for rounding are left out.
    """
    size = np.trace(matrix)
    tiny = size * len(matrix) * np.finfo(float).eps
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(count, len(matrix)) + 1):
        if eigenvalues_above(matrix, tiny) < number:
            break
        low, high = _isolate(matrix, number, 0.0, size + tiny, tiny)
        while True:
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, tiny)
            certain = eigenvalues_above(matrix, value + tiny) < number <= eigenvalues_above(matrix, value - tiny)
            if certain or high - low <= tiny:
                break
            # It ran off to a neighbour: start closer.
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def scaled(column: str | Column) -> Column:
    """A vector's entries times 256, rounded down; NULL when the vector is unusable."""
    entries = F.col(column) if isinstance(column, str) else column
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE)))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moments(vectors: DataFrame, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all centred vectors, after projecting them on the rows of ``onto``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(onto), len(onto)))
        for batch in batches:
            moved = (_rows(batch.column(0), len(mean)) - mean) @ onto.T
            total += moved.T @ moved
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "total": total.ravel()})

    sums = vectors.mapInArrow(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((len(onto), len(onto)))
    for row in sums.collect():
        out[row["i"], row["j"]] = row["total"]
    return out


@dataclass
class Whitening:
    """Statistics of the distinct vectors and their leading components."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: list[float]
    identity_error: float | None

    def apply(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Usable rows with ``whitened`` (an array) and ``deviation`` in place of any columns of these names.

        ``deviation`` is the exact sum of squares of n * x - sum over all dimensions, NULL beyond 64 bits.
        """
        n, sums, width = self.n, self.sums, len(self.sums)
        mean, onto = np.array([s / n for s in sums]), self.directions / np.sqrt(self.variances)[:, None]
        kind = T.StructType([T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])

        @F.arrow_udf(kind)
        def whiten(column: pa.Array) -> pa.Array:
            x = _rows(column, width)
            largest = n * max((abs(int(v)) for v in (x.min(initial=0), x.max(initial=0)))) + max(map(abs, sums), default=0)
            exact = np.int64 if largest**2 * max(width, 1) < 1 << 63 else object
            apart = x.astype(exact) * n - np.array(sums, exact)
            deviation = [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(axis=1)]
            moved = (x - mean) @ onto.T
            ends = pa.array(np.arange(len(x) + 1) * moved.shape[1], pa.int32())
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(moved.ravel())), pa.array(deviation, pa.int64())], ["whitened", "deviation"])

        kept = [F.col(f"row.`{c}`") for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
        rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"), scaled(column).alias("x"))
        return (rows.filter(F.size("x") == width).select("row", whiten("x").alias("made"))
                .select(*kept, "made.whitened", "made.deviation"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening | None:
    """Leading components of the distinct usable vectors; None when there is no such vector."""
    distinct = stored(vectors.select(scaled(column).alias("x")).filter("x IS NOT NULL").distinct(), "vectors")
    common = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width, n = common["width"], common["count"]
    distinct = distinct.filter(F.size("x") == width)
    sums = [int(s) for s in distinct.agg(F.count("*"), *(F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(width))).first()[1:]]
    mean = np.array([s / n for s in sums])
    covariance = _moments(distinct, mean, np.eye(width)) / n
    variances, directions = leading_eigenpairs(covariance, components)
    error = None
    if len(variances):
        whitened = _moments(distinct, mean, directions / np.sqrt(variances)[:, None]) / n
        error = float(np.abs(whitened - np.eye(len(variances))).max())
    return Whitening(n, sums, variances, directions, [float(v / np.trace(covariance)) for v in variances], error)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and leading component, with the share of variance that the component explains."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], T.StructType([
            vectors.schema["vec_id"], *(T.StructField(name, kind) for name, kind in (
                ("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()), ("whitened", T.DoubleType()),
                ("explained", T.DoubleType()), ("identity_error", T.DoubleType())))]))
    parts = [F.struct(F.lit(i + 1).alias("component"), F.get("whitened", F.lit(i)).alias("whitened"),
                      F.lit(fitted.explained[i] if i < len(fitted.explained) else 0.0).alias("explained"))
             for i in range(min(COMPONENTS, len(fitted.sums)))]
    return fitted.apply(vectors).select("vec_id", "deviation", F.explode(F.array(*parts)).alias("part")).select(
        "vec_id", "part.component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "part.whitened", "part.explained",
        F.lit(fitted.identity_error).cast("double").alias("identity_error"))
