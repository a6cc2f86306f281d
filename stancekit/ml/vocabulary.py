"""Shared vocabulary of n-gram terms and binary presence features.

Term statistics are one aggregation over exploded terms with map-side
combine, so hot terms (the empty term, stop words) are pre-aggregated in
every task. Only the capped vocabulary (at most ``max_size`` terms, MLlib's
default 262,144) ever reaches the driver, because it is the model itself.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MIN_DOCS = 10
DEFAULT_MAX_SIZE = 262144


class EmptyVocabularyError(ValueError):
    """No term reaches the document-frequency threshold."""


def term_statistics(docs: DataFrame, terms: str = "terms") -> DataFrame:
    """Per term: ``doc_count`` (rows containing it) and ``occurrences`` (all repeats).

    Both come from one shuffle: every row contributes its terms (counted as
    occurrences) and its distinct terms (counted as documents), tagged, into a
    single grouped sum.

    ``explode_outer`` plus a NULL filter on the generated column is used on
    purpose: a plain ``explode`` makes the optimizer infer a not-NULL filter
    on the input array and push it below the projections, which would copy
    the whole tokeniser expression into that filter and run it again.
    """
    d = docs.select(F.col(terms).alias("__t"))
    tagged = d.select(
        F.explode_outer(
            F.concat(
                F.transform("__t", lambda t: F.struct(t.alias("term"), F.lit(0).alias("doc"), F.lit(1).alias("occ"))),
                F.transform(F.array_distinct("__t"),
                            lambda t: F.struct(t.alias("term"), F.lit(1).alias("doc"), F.lit(0).alias("occ"))),
            )
        ).alias("e")
    ).filter(F.col("e").isNotNull())
    return tagged.groupBy(F.col("e.term").alias("term")).agg(
        F.sum("e.doc").cast("bigint").alias("doc_count"),
        F.sum("e.occ").cast("bigint").alias("occurrences"),
    )


def frequent_terms(docs: DataFrame, min_docs: int = DEFAULT_MIN_DOCS, terms: str = "terms") -> DataFrame:
    """Terms found in at least ``min_docs`` rows, with both counts."""
    return term_statistics(docs, terms).filter(F.col("doc_count") >= F.lit(min_docs))


def fit_vocabulary(docs: DataFrame, min_docs: int = DEFAULT_MIN_DOCS, max_size: int = DEFAULT_MAX_SIZE,
                   terms: str = "terms") -> DataFrame:
    """The vocabulary as ``term, doc_count, occurrences, term_index``.

    Terms are numbered from 0 by occurrences descending, ties by term in
    code-point order, and only the first ``max_size`` are kept. The cut is a
    top-k (per-partition heaps merged), so the numbering window only ever sees
    ``max_size`` rows.
    """
    qualifying = frequent_terms(docs, min_docs, terms)
    top = qualifying.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(max_size)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("term").asc())
    return top.withColumn("term_index", (F.row_number().over(w) - 1).cast("int"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """Collect the (capped) vocabulary in index order; raise when it is empty."""
    rows = vocab.select("term", "term_index").orderBy("term_index").collect()
    if not rows:
        raise EmptyVocabularyError("the vocabulary is empty: no term reaches the document threshold")
    return [r["term"] for r in rows]


def vocabulary_digest(terms: list[str]) -> str:
    h = hashlib.sha256()
    for t in terms:
        h.update(t.encode("utf-8"))
        h.update(b"\x00")
    return h.hexdigest()


def vectorizer(terms: list[str], input_col: str = "terms", output_col: str = "features") -> CountVectorizerModel:
    """A binary presence vectoriser over a fixed vocabulary; unknown terms are ignored."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col, binary=True)


def presence_pairs(docs: DataFrame, vocab: DataFrame, keys: list[str], terms: str = "terms") -> DataFrame:
    """Sparse presence as (keys..., term_index, 1.0) rows, one per distinct vocabulary term.

    The vocabulary side is capped at ``max_size`` rows, a proven bound, so it
    is broadcast; the documents are never densified.
    """
    d = docs.select(*keys, F.explode_outer(F.array_distinct(terms)).alias("term")).filter(F.col("term").isNotNull())
    v = F.broadcast(vocab.select("term", "term_index"))
    return d.join(v, "term", "inner").select(*keys, "term_index", F.lit(1.0).alias("value"))
