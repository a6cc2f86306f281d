"""Model jobs over a folder of tables: training set, vocabulary, training, scoring, evaluation.

Each job takes the Spark session and the folder holding the input tables
(``comments``, ``submissions``, ``sentiment_labels``, ... as Parquet) and
returns a DataFrame. Expensive intermediate tables (the tokenised training
set and corpus, the vocabulary, the model, scored rows) are written once to
the workspace and reused by later jobs over the same inputs.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions.scalar import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD
from stancekit.ml.classifiers import (
    DEFAULT_FOLDS, DEFAULT_GRID, DEFAULT_MAX_ITER, calibration_bins, cross_validate, exact_auc, ranked_terms,
    weight_table,
)
from stancekit.ml.model import (
    SentimentModel, check_model, fixed_logistic_model, latest_model, load_model, new_model_version,
)
from stancekit.ml.vocabulary import (
    DEFAULT_MIN_DOCS, EmptyVocabularyError, fit_vocabulary, presence_pairs, vectorizer, vocabulary_terms,
)
from stancekit.operators.corpus import CORPUS_COLUMNS, multi_target_training_set, scoring_corpus, training_set
from stancekit.operators.sampling import sample_by_key, split_assignment, split_column
from stancekit.plans.workspace import Workspace
from stancekit.sources.files import complete_version, materialize
from stancekit.functions.filters import QUOTE_RE2, SARCASM_RE2
from stancekit.functions.text import terms_sql, with_terms

SCORED_COLUMNS = [
    "id", "created_utc", "author_flair_text", "comment_score", "submission_id", "title", "submission_score",
    "p_pos", "p_neg", "pos", "neg",
]
TARGETS = {"dem": "labeldem", "gop": "labelgop", "djt": "labeldjt"}


# ---------------------------------------------------------------- tables

def training_table(ws: Workspace) -> DataFrame:
    """The tokenised training set (label join, terms, 0/1 targets), written once."""
    return materialize(ws.spark, lambda: training_set(ws.table("comments"), ws.table("sentiment_labels")),
                       ws.path("training_set"))


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand labels joined to comments, with terms and positive/negative targets."""
    return training_table(Workspace(spark, tables_dir))


def vocabulary_table(ws: Workspace, min_docs: int = DEFAULT_MIN_DOCS) -> DataFrame:
    """The shared vocabulary over all training rows, before any split."""
    vocab = materialize(ws.spark, lambda: fit_vocabulary(training_table(ws), min_docs),
                        ws.path(f"vocabulary-{min_docs}"))
    if not vocab.take(1):
        raise EmptyVocabularyError("the vocabulary is empty: no term reaches the document threshold")
    return vocab


def fit_vocabulary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms present in at least ten labelled rows, numbered by occurrences."""
    return vocabulary_table(Workspace(spark, tables_dir))


def corpus_table(ws: Workspace) -> DataFrame:
    """The filtered, thread-joined, tokenised scoring corpus, written once (reused on restart)."""
    return materialize(ws.spark, lambda: scoring_corpus(ws.table("comments"), ws.table("submissions"),
                                                        with_author=True),
                       ws.path("corpus"))


def sampled_corpus(ws: Workspace, fraction: float, salt: str = "sample") -> DataFrame:
    """The corpus rows of a key-hash sample, tokenising only the sampled comments.

    The sample is a pure function of the comment id, so applying it to the
    comments before the filters, the thread join and the tokeniser gives the
    same rows as sampling the finished corpus. When the full corpus copy
    already exists it is sampled directly; otherwise only the sampled share
    (2% by default) is ever tokenised.
    """
    if fraction >= 1.0:
        return corpus_table(ws)
    if complete_version(ws.spark, ws.path("corpus")) is not None:
        return sample_by_key(corpus_table(ws), "id", fraction, salt)
    return materialize(
        ws.spark,
        lambda: scoring_corpus(sample_by_key(ws.table("comments"), "id", fraction, salt), ws.table("submissions"),
                               with_author=True),
        ws.path(f"corpus-sample-{salt}-{fraction}"))


def build_scoring_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments without quotes or sarcasm, joined to their thread, with report columns and terms."""
    return corpus_table(Workspace(spark, tables_dir)).select(*CORPUS_COLUMNS)


def binary_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse presence of vocabulary terms per comment version as (id, retrieved_at, term_index, 1.0)."""
    ws = Workspace(spark, tables_dir)
    vocab = vocabulary_table(ws)
    docs = with_terms(ws.table("comments").select("id", "retrieved_at", "body")
                      .dropDuplicates(["id", "retrieved_at"]), "body", "terms")
    return presence_pairs(docs, vocab, ["id", "retrieved_at"])


# ---------------------------------------------------------------- training

def train_pair(ws: Workspace, training: DataFrame, vocab_terms: list[str], labels: dict[str, str],
               grid: list[float] | None = None, folds: int = DEFAULT_FOLDS,
               max_iter: int = DEFAULT_MAX_ITER, thresholds: dict[str, float] | None = None,
               outputs: dict[str, tuple[str, str]] | None = None) -> SentimentModel:
    """Train one classifier per label column on its own seeded training half.

    ``labels`` maps a classifier name (also its split salt and column prefix)
    to its 0/1 label column.
    """
    vec = vectorizer(vocab_terms)
    feats = vec.transform(training)

    def fit_one(name: str, label: str):
        half = feats.filter(split_column("comment_id", name) == F.lit("train"))
        return cross_validate(half, label, name, grid, folds, max_iter)

    # The classifiers are independent; fitting them from concurrent driver
    # threads lets their small per-iteration jobs share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, len(labels))) as pool:
        fitted = list(pool.map(lambda kv: fit_one(*kv), labels.items()))
    trained, summary = [], []
    for (name, _), tc in zip(labels.items(), fitted):
        prob_col, flag_col = (outputs or {}).get(name, (f"p_{name}", name))
        trained.append(({"prefix": name, "probability": prob_col, "flag": flag_col,
                         "threshold": (thresholds or {}).get(name, 0.5)}, tc.model))
        summary.append({"classifier": name, "train_rows": tc.train_rows, "grid": tc.grid,
                        "mean_aucs": tc.mean_aucs, "chosen": tc.chosen, "cv_auc": tc.cv_auc})
    return SentimentModel.build(vec, trained, summary)


def trained_model(ws: Workspace, grid: list[float] | None = None) -> SentimentModel:
    """The saved positive/negative model, trained only when no complete one exists."""
    root = ws.model_path if not grid or grid == DEFAULT_GRID else ws.path("model-grid-" + "-".join(map(str, grid)))
    path = latest_model(ws.spark, root)
    if path is None:
        path = new_model_version(root)
        training = training_table(ws)
        terms = vocabulary_terms(vocabulary_table(ws))
        model = train_pair(
            ws, training, terms, {"positive": "positive", "negative": "negative"}, grid,
            thresholds={"positive": POSITIVE_THRESHOLD, "negative": NEGATIVE_THRESHOLD},
            outputs={"positive": ("p_pos", "pos"), "negative": ("p_neg", "neg")},
        )
        model.save(ws.spark, path)
    return load_model(ws.spark, path)


def train_sentiment_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse) the two classifiers; one summary row per classifier."""
    ws = Workspace(spark, tables_dir)
    model = trained_model(ws)
    size = model.spec["vocabulary_size"]
    rows = [(s["classifier"], int(s["train_rows"]), int(size), float(s["cv_auc"])) for s in model.spec["summary"]]
    return spark.createDataFrame(rows, "classifier string, train_rows bigint, vocabulary_size int, cv_auc double")


def cross_validate_classifier(spark: SparkSession, tables_dir: str, target: str = "positive",
                              grid: list[float] | None = None) -> DataFrame:
    """Mean fold AUC per regularisation value for one classifier; the best is refitted."""
    ws = Workspace(spark, tables_dir)
    grid = grid or DEFAULT_GRID
    feats = vectorizer(vocabulary_terms(vocabulary_table(ws))).transform(training_table(ws))
    half = feats.filter(split_column("comment_id", target) == F.lit("train"))
    tc = cross_validate(half, target, target, grid)
    rows = [(float(r), float(m), bool(r == tc.chosen)) for r, m in zip(tc.grid, tc.mean_aucs)]
    return spark.createDataFrame(rows, "reg_param double, mean_auc double, chosen boolean")


def train_test_split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded 50/50 split of labelled comments, per classifier."""
    return split_assignment(training_table(Workspace(spark, tables_dir)))


# ---------------------------------------------------------------- scoring

def _scored(ws: Workspace, name: str, fraction: float) -> DataFrame:
    def build():
        model = trained_model(ws)
        return model.score_terms(sampled_corpus(ws, fraction)).select(*SCORED_COLUMNS)

    trained_model(ws)
    return materialize(ws.spark, build, ws.path(name))


def score_comments(spark: SparkSession, tables_dir: str, fraction: float = 0.02) -> DataFrame:
    """Score a repeatable 2% sample of the corpus with the saved model (scored rows written once)."""
    return _scored(Workspace(spark, tables_dir), f"scored-{fraction}", fraction)


def score_full_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every corpus row with the saved model."""
    return _scored(Workspace(spark, tables_dir), "scored-1.0", 1.0)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every corpus row before and after a save and a fresh load of the model.

    The copy is saved to a new folder of this run, loaded back (which checks
    the vocabulary against the classifiers) and both score the same rows in
    one pass.
    """
    ws = Workspace(spark, tables_dir)
    model = trained_model(ws)
    path = ws.path("model-roundtrip", uuid.uuid4().hex)
    model.save(spark, path)
    loaded = load_model(spark, path)
    if loaded.vocabulary != model.vocabulary:
        raise ValueError("the loaded vocabulary differs from the saved one")
    corpus = corpus_table(ws).select("id", "terms")
    first = model.score_terms(corpus, keep_terms=True).select(
        "id", "terms", F.col("p_pos").alias("p_pos_before"), F.col("p_neg").alias("p_neg_before"))
    second = loaded.score_terms(first)
    return second.select("id", "p_pos_before", F.col("p_pos").alias("p_pos_after"),
                         "p_neg_before", F.col("p_neg").alias("p_neg_after"))


def title_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each thread title scored with the comment classifiers."""
    ws = Workspace(spark, tables_dir)
    model = trained_model(ws)
    subs = ws.table("submissions").select("id", "retrieved_at", "title") \
        .filter(F.col("title").isNotNull()).dropDuplicates(["id", "retrieved_at"])
    return model.score_text(subs, "title").select("id", "retrieved_at", "p_pos", "p_neg", "pos", "neg")


def top_model_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The terms with the largest and smallest weight in each classifier."""
    ws = Workspace(spark, tables_dir)
    model = trained_model(ws)
    vocab = vocabulary_table(ws)
    out = None
    for name, lr in model.classifiers.items():
        part = ranked_terms(vocab, weight_table(spark, model.vocabulary, lr), k).select(
            F.lit(name).alias("classifier"), "direction", "rank", "term", "weight")
        out = part if out is None else out.unionByName(part)
    return out


def linear_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities under a fixed logistic model: weight(t) = (len(t) mod 5 - 2) / 4, intercept -1.5.

    Scored by the same vectoriser and MLlib transform path as trained models,
    so it checks scoring apart from training.
    """
    ws = Workspace(spark, tables_dir)
    terms = vocabulary_terms(vocabulary_table(ws))
    weights = [((len(t) % 5) - 2) / 4.0 for t in terms]
    lr = fixed_logistic_model(spark, weights, -1.5, "fixed")
    model = SentimentModel.build(vectorizer(terms), [
        ({"prefix": "fixed", "probability": "probability", "flag": "__flag", "threshold": 0.5}, lr)])
    check_model(model)
    docs = with_terms(ws.table("comments").select("id", "retrieved_at", "body")
                      .filter(F.col("body").isNotNull()).dropDuplicates(["id", "retrieved_at"]), "body", "terms")
    return model.score_terms(docs).select("id", "retrieved_at", "probability")


# ---------------------------------------------------------------- evaluation

def _holdout(ws: Workspace) -> tuple[SentimentModel, DataFrame]:
    """Model fitted on training halves only (vocabulary included) and the test rows."""
    training = training_table(ws)
    train_any = training.filter((split_column("comment_id", "positive") == "train")
                                | (split_column("comment_id", "negative") == "train"))
    path = latest_model(ws.spark, ws.path("model-holdout"))
    if path is None:
        path = new_model_version(ws.path("model-holdout"))
        vocab = materialize(ws.spark, lambda: fit_vocabulary(train_any), ws.path("vocabulary-holdout"))
        model = train_pair(ws, training, vocabulary_terms(vocab), {"positive": "positive", "negative": "negative"},
                           thresholds={"positive": POSITIVE_THRESHOLD, "negative": NEGATIVE_THRESHOLD},
                           outputs={"positive": ("p_pos", "pos"), "negative": ("p_neg", "neg")})
        model.save(ws.spark, path)
    return load_model(ws.spark, path), training


def holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each classifier on its held-out test half."""
    ws = Workspace(spark, tables_dir)
    model, training = _holdout(ws)
    scored = model.score_terms(training, keep_terms=False)
    rows = []
    for name, prob in (("positive", "p_pos"), ("negative", "p_neg")):
        test = scored.filter(split_column("comment_id", name) == F.lit("test"))
        p, n, auc = exact_auc(spark, test, prob, name)
        rows.append((name, p + n, auc))
    return spark.createDataFrame(rows, "classifier string, test_rows bigint, auc double")


def probability_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Mean predicted probability against observed label rate per probability bin, on test halves."""
    ws = Workspace(spark, tables_dir)
    model, training = _holdout(ws)
    scored = model.score_terms(training)
    out = None
    for name, prob in (("positive", "p_pos"), ("negative", "p_neg")):
        test = scored.filter(split_column("comment_id", name) == F.lit("test"))
        part = calibration_bins(test, prob, name, bins).select(
            F.lit(name).alias("classifier"), "bin", "rows", "mean_p", "label_rate")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- several targets

def multi_target_model(ws: Workspace) -> SentimentModel:
    path = latest_model(ws.spark, ws.path("model-multi"))
    if path is None:
        path = new_model_version(ws.path("model-multi"))
        training = materialize(
            ws.spark, lambda: multi_target_training_set(ws.table("comments"), ws.table("sentiment_labels"),
                                                        list(TARGETS.values())),
            ws.path("training_set-multi"))
        terms = vocabulary_terms(vocabulary_table(ws))
        labels, thresholds, outputs = {}, {}, {}
        for short, col in TARGETS.items():
            for cls, thr in (("positive", POSITIVE_THRESHOLD), ("negative", NEGATIVE_THRESHOLD)):
                name = f"{short}_{cls}" if short != "djt" else cls
                labels[name] = f"{col}_{cls}"
                thresholds[name] = thr
                outputs[name] = (f"p_{short}_{cls}", f"{short}_{cls}_flag")
        model = train_pair(ws, training, terms, labels, thresholds=thresholds, outputs=outputs)
        model.save(ws.spark, path)
    return load_model(ws.spark, path)


def multi_target_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative flags for every corpus row and each of the three targets."""
    ws = Workspace(spark, tables_dir)
    model = multi_target_model(ws)
    scored = model.score_terms(corpus_table(ws).select("id", "terms"))
    per_target = [
        F.struct(F.lit(short).alias("target"), F.col(f"{short}_positive_flag").alias("pos"),
                 F.col(f"{short}_negative_flag").alias("neg"))
        for short in TARGETS
    ]
    return scored.select("id", F.explode(F.array(*per_target)).alias("t")).select(
        "id", "t.target", F.col("t.pos").cast("int").alias("pos"), F.col("t.neg").cast("int").alias("neg"))


# ---------------------------------------------------------------- model reports

def daily_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: scored corpus rows, mean model probabilities and flagged rows.

    Watching the mean probabilities next to the flag rates shows drift of the
    model's scores across the span, not only of the thresholded shares.
    """
    from stancekit.functions.scalar import epoch_day

    scored = score_full_corpus(spark, tables_dir)
    return scored.groupBy(epoch_day("created_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.avg("p_pos").alias("mean_p_pos"), F.avg("p_neg").alias("mean_p_neg"),
        F.sum("pos").cast("bigint").alias("pos_rows"), F.sum("neg").cast("bigint").alias("neg_rows"),
    )


def thread_title_vs_comments(spark: SparkSession, tables_dir: str, more_than: int = 10) -> DataFrame:
    """Per thread version: the title's own flags next to its comments' positive and negative rates.

    Comment rates come from the model-scored corpus (threads with more than
    ``more_than`` rows); titles are scored by the same model. Both sides are
    aggregated or one row per thread version before the join.
    """
    titles = title_sentiment_scores(spark, tables_dir).select(
        F.col("id").alias("submission_id"), "retrieved_at", F.col("p_pos").alias("title_p_pos"),
        F.col("p_neg").alias("title_p_neg"), F.col("pos").alias("title_pos"), F.col("neg").alias("title_neg"))
    rates_ = score_full_corpus(spark, tables_dir).groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("comment_rows"), F.avg("pos").alias("pos_pct"), F.avg("neg").alias("neg_pct"))
    rates_ = rates_.filter(F.col("comment_rows") > F.lit(more_than))
    return titles.join(rates_, "submission_id").select(
        "submission_id", "retrieved_at", "title_p_pos", "title_p_neg", "title_pos", "title_neg",
        "comment_rows", "pos_pct", "neg_pct")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names.

SQL_TRAINING_SOURCE = """(SELECT row_number() OVER () AS rid, l.Input_id AS comment_id, c.body, l.labeldjt
  FROM comments c JOIN sentiment_labels l ON c.id = l.Input_id WHERE c.body IS NOT NULL)"""

SQL_VOCABULARY = """
vocab_terms AS (SELECT rid, unnest(terms) AS term FROM training),
vocab_stats AS (SELECT term, count(DISTINCT rid) AS doc_count, count(*) AS occurrences FROM vocab_terms
                GROUP BY term HAVING count(DISTINCT rid) >= 10),
vocab AS (SELECT term, doc_count, occurrences,
                 CAST(row_number() OVER (ORDER BY occurrences DESC, term ASC) - 1 AS INTEGER) AS term_index
          FROM vocab_stats QUALIFY term_index < 262144)
"""

SQL_WITH_VOCABULARY = "WITH " + terms_sql(SQL_TRAINING_SOURCE, ["rid", "comment_id", "labeldjt"], "training") + \
    "," + SQL_VOCABULARY

BUILD_TRAINING_SET_SQL = "WITH " + terms_sql(SQL_TRAINING_SOURCE, ["rid", "comment_id", "labeldjt"], "training") + """
SELECT comment_id, terms, labeldjt, CASE WHEN labeldjt = '1' THEN 1 ELSE 0 END AS positive,
       CASE WHEN labeldjt = '-1' THEN 1 ELSE 0 END AS negative
FROM training
"""

FIT_VOCABULARY_SQL = SQL_WITH_VOCABULARY + "SELECT term, doc_count, occurrences, term_index FROM vocab"

SQL_DOCS = terms_sql("(SELECT DISTINCT id, retrieved_at, body FROM comments WHERE body IS NOT NULL)",
                     ["id", "retrieved_at"], "docs")

BINARY_FEATURE_VECTORS_SQL = SQL_WITH_VOCABULARY + "," + SQL_DOCS + """,
doc_terms AS (SELECT id, retrieved_at, unnest(list_distinct(terms)) AS term FROM docs)
SELECT d.id, d.retrieved_at, v.term_index, 1.0::DOUBLE AS value FROM doc_terms d JOIN vocab v ON d.term = v.term
"""

LINEAR_SCORES_SQL = SQL_WITH_VOCABULARY + "," + SQL_DOCS + """,
doc_terms AS (SELECT id, retrieved_at, unnest(list_distinct(terms)) AS term FROM docs),
margins AS (SELECT d.id, d.retrieved_at, sum(((length(v.term) % 5) - 2)::DOUBLE / 4.0::DOUBLE) AS m
            FROM doc_terms d JOIN vocab v ON d.term = v.term GROUP BY d.id, d.retrieved_at)
SELECT docs.id, docs.retrieved_at, 1.0 / (1.0 + exp(-(-1.5 + coalesce(margins.m, 0.0)))) AS probability
FROM docs LEFT JOIN margins ON docs.id = margins.id AND docs.retrieved_at = margins.retrieved_at
"""

SQL_CORPUS_SOURCE = f"""(SELECT c.id, c.created_utc, c.author_flair_text, c.score AS comment_score, c.body,
       s.id AS submission_id, s.title, s.score AS submission_score
  FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id
  WHERE c.body IS NOT NULL AND NOT regexp_matches(c.body, '{QUOTE_RE2}')
    AND NOT regexp_matches(c.body, '{SARCASM_RE2}'))"""

BUILD_SCORING_CORPUS_SQL = "WITH " + terms_sql(
    SQL_CORPUS_SOURCE,
    ["id", "created_utc", "author_flair_text", "comment_score", "submission_id", "title", "submission_score"],
    "corpus") + """
SELECT id, created_utc, author_flair_text, comment_score, terms, submission_id, title, submission_score FROM corpus
"""

ORACLE_SQL = {
    "build_training_set": BUILD_TRAINING_SET_SQL,
    "fit_vocabulary": FIT_VOCABULARY_SQL,
    "binary_feature_vectors": BINARY_FEATURE_VECTORS_SQL,
    "linear_scores": LINEAR_SCORES_SQL,
    "build_scoring_corpus": BUILD_SCORING_CORPUS_SQL,
}
