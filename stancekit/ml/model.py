"""The saved sentiment model: vocabulary, classifiers and thresholds in one artifact.

It is an MLlib ``PipelineModel`` with these stages:

1. a ``CountVectorizerModel`` (binary presence over the fitted vocabulary),
2. one ``LogisticRegressionModel`` per classifier, each with its own output
   column names so several can score one table,
3. :class:`ScoreColumns`, which turns each class-1 probability into a
   ``p_*`` column and a strict-threshold 0/1 flag and records the vocabulary
   digest the classifiers were trained against.

Saving them together means weights can never line up with a refitted
vocabulary: :func:`load_model` checks the vocabulary against the digest and
every classifier's feature count, and raises on any mismatch.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions.text import with_terms
from stancekit.ml.vocabulary import vocabulary_digest
from stancekit.session import _fs, list_files, path_exists

COMPLETE_MARKER = "_MODEL_COMPLETE"


class ModelMismatchError(ValueError):
    """A saved model whose vocabulary does not match its classifiers."""


class ScoreColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Probability and flag columns from the classifiers' probability vectors.

    ``spec`` is a JSON document: ``outputs`` lists, per classifier, its column
    prefix, the probability and flag column names and the threshold;
    ``vocabulary_digest`` and ``vocabulary_size`` pin the vocabulary;
    ``summary`` keeps training figures.
    """

    spec = Param(Params._dummy(), "spec", "JSON description of outputs and vocabulary",
                 typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, spec: str = "{}"):
        super().__init__()
        self._setDefault(spec="{}")
        self._set(**self._input_kwargs)

    def get_spec(self) -> dict:
        return json.loads(self.getOrDefault(self.spec))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = self.get_spec()
        out = dataset
        drop = ["features"]
        for o in spec["outputs"]:
            prefix = o["prefix"]
            p = vector_to_array(F.col(f"{prefix}_probability")).getItem(1)
            out = out.withColumn(o["probability"], p)
            out = out.withColumn(o["flag"], (F.col(o["probability"]) > F.lit(float(o["threshold"]))).cast("int"))
            drop += [f"{prefix}_probability", f"{prefix}_raw", f"{prefix}_prediction"]
        return out.drop(*[c for c in drop if c in out.columns])


def classifier_columns(prefix: str) -> dict:
    return {
        "probabilityCol": f"{prefix}_probability",
        "rawPredictionCol": f"{prefix}_raw",
        "predictionCol": f"{prefix}_prediction",
    }


class SentimentModel:
    """A fitted vocabulary plus named classifiers, scoring term arrays or raw text."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        stages = pipeline.stages
        self.vectorizer: CountVectorizerModel = stages[0]
        self.scorer: ScoreColumns = stages[-1]
        spec = self.scorer.get_spec()
        self.classifiers: dict[str, LogisticRegressionModel] = {
            o["prefix"]: m for o, m in zip(spec["outputs"], stages[1:-1])
        }

    @classmethod
    def build(cls, vectorizer: CountVectorizerModel, classifiers: list[tuple[dict, LogisticRegressionModel]],
              summary: list | None = None) -> "SentimentModel":
        terms = list(vectorizer.vocabulary)
        spec = {
            "outputs": [o for o, _ in classifiers],
            "vocabulary_digest": vocabulary_digest(terms),
            "vocabulary_size": len(terms),
            "summary": summary or [],
        }
        stages = [vectorizer, *[m for _, m in classifiers], ScoreColumns(spec=json.dumps(spec))]
        return cls(PipelineModel(stages))

    @property
    def spec(self) -> dict:
        return self.scorer.get_spec()

    @property
    def vocabulary(self) -> list[str]:
        return list(self.vectorizer.vocabulary)

    def score_terms(self, df: DataFrame, terms: str = "terms", keep_terms: bool = False) -> DataFrame:
        """Append each classifier's probability and flag to rows holding a term array."""
        src = df if terms == "terms" else df.withColumnRenamed(terms, "terms")
        out = self.pipeline.transform(src)
        return out if keep_terms else out.drop("terms")

    def score_text(self, df: DataFrame, text: str = "body") -> DataFrame:
        """Clean ``text`` into terms and score them."""
        return self.score_terms(with_terms(df, text, "terms"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all stages to a new ``path``, then write a completion marker."""
        self.pipeline.write().save(path)
        hpath, fs = _fs(spark, f"{path}/{COMPLETE_MARKER}")
        fs.create(hpath, True).close()


def model_is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{COMPLETE_MARKER}")


def latest_model(spark: SparkSession, root: str) -> str | None:
    """The newest complete model version below ``root`` (``v-*`` folders), if any."""
    done = None
    for p in list_files(spark, root):
        if p.rstrip("/").rsplit("/", 1)[-1].startswith("v-") and model_is_complete(spark, p):
            done = p
    return done


def new_model_version(root: str) -> str:
    return f"{root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def load_model(spark: SparkSession, path: str) -> SentimentModel:
    """Load a saved model and check that its vocabulary matches its classifiers."""
    if not model_is_complete(spark, path):
        raise FileNotFoundError(f"no complete saved model at {path}")
    model = SentimentModel(PipelineModel.load(path))
    check_model(model)
    return model


def check_model(model: SentimentModel) -> None:
    spec = model.spec
    terms = model.vocabulary
    if len(terms) != spec["vocabulary_size"] or vocabulary_digest(terms) != spec["vocabulary_digest"]:
        raise ModelMismatchError("the saved vocabulary differs from the one the classifiers were trained on")
    for name, lr in model.classifiers.items():
        if lr.numFeatures != len(terms):
            raise ModelMismatchError(
                f"classifier {name} has {lr.numFeatures} weights for a vocabulary of {len(terms)} terms")


def fixed_logistic_model(spark: SparkSession, weights: list[float], intercept: float,
                         prefix: str) -> LogisticRegressionModel:
    """A binary logistic model with given weights, scoring exactly as a trained one does."""
    from pyspark.ml.common import _py2java
    from pyspark.ml.linalg import Vectors

    sc = spark.sparkContext
    jvec = _py2java(sc, Vectors.dense(weights))
    jmodel = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        "fixed_logistic_" + prefix, jvec, float(intercept))
    model = LogisticRegressionModel(jmodel)
    model._transfer_params_from_java()
    cols = classifier_columns(prefix)
    model.set(model.probabilityCol, cols["probabilityCol"])
    model.set(model.rawPredictionCol, cols["rawPredictionCol"])
    model.set(model.predictionCol, cols["predictionCol"])
    model.set(model.featuresCol, "features")
    return model
