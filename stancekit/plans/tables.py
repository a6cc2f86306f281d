"""Jobs over a folder of input tables: cleaning, quality reports, versions and raw-line ingest.

Each function takes the Spark session and the folder holding the input
tables as Parquet and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.functions.filters import QUOTE_RE2, SARCASM_RE2, is_quote, is_sarcasm
from stancekit.functions.scalar import SQL_DAY, SQL_STATES, SQL_UNIT, epoch_day
from stancekit.functions.text import clean_text, terms_sql, with_terms
from stancekit.ml.vocabulary import frequent_terms
from stancekit.operators import copying, corpus, quality, state_terms, versions, withdrawal
from stancekit.operators.sampling import sample_by_key
from stancekit.plans.modeling import corpus_table
from stancekit.plans.workspace import Workspace
from stancekit.sources import lines as raw_lines


def _comment_versions(ws: Workspace, *cols: str) -> DataFrame:
    """One row per distinct (id, retrieved_at); such rows are copies of each other."""
    return ws.table("comments").select("id", "retrieved_at", *cols).dropDuplicates(["id", "retrieved_at"])


def _spread_versions(ws: Workspace, *cols: str) -> DataFrame:
    """The rows of :func:`_comment_versions` in as many partitions as a shuffle has.

    Spark otherwise merges them into few large ones by their bytes, and costly
    work on the texts then leaves cores idle while the last ones end.
    """
    parts = int(ws.spark.conf.get("spark.sql.shuffle.partitions"))
    return ws.table("comments").select("id", "retrieved_at", *cols).repartition(parts, "id", "retrieved_at") \
        .dropDuplicates(["id", "retrieved_at"])


def clean_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed text and space-joined unigrams, bigrams and trigrams per comment version."""
    ws = Workspace(spark, tables_dir)
    return clean_text(_comment_versions(ws, "body"), "body", keep=["id", "retrieved_at"])


def comment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined term list per comment version."""
    ws = Workspace(spark, tables_dir)
    return with_terms(_comment_versions(ws, "body"), "body", "terms").select("id", "retrieved_at", "terms")


def flag_quotes_and_sarcasm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote-reply and sarcasm flags per comment version."""
    return corpus.quote_sarcasm_flags(Workspace(spark, tables_dir).table("comments"))


def quote_sarcasm_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, rows with a body and how many each text filter removes."""
    c = Workspace(spark, tables_dir).table("comments").filter(F.col("body").isNotNull())
    f = c.select(epoch_day("created_utc").alias("date"),
                 is_quote("body").alias("q"), is_sarcasm("body").alias("s"))
    return f.groupBy("date").agg(
        F.count(F.lit(1)).alias("comment_rows"),
        F.sum(F.col("q").cast("long")).alias("quote_rows"),
        F.sum(F.col("s").cast("long")).alias("sarcasm_rows"),
        F.sum((F.col("q") | F.col("s")).cast("long")).alias("dropped_rows"),
    )


def corpus_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All comment rows, rows kept by the text filters, corpus rows and kept rows without a thread."""
    ws = Workspace(spark, tables_dir)
    return corpus.row_counts(ws.table("comments"), ws.table("submissions"))


def orphan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments the thread join loses, with rows and distinct ids per link id."""
    ws = Workspace(spark, tables_dir)
    return corpus.orphan_comments(ws.table("comments"), ws.table("submissions"))


def corpus_term_frequency(spark: SparkSession, tables_dir: str, min_docs: int = 10) -> DataFrame:
    """Document frequency and occurrences of every term over all comment versions."""
    ws = Workspace(spark, tables_dir)
    docs = with_terms(_comment_versions(ws, "body").filter(F.col("body").isNotNull()), "body", "terms")
    return frequent_terms(docs, min_docs).select("term", "doc_count", "occurrences")


def sample_comments(spark: SparkSession, tables_dir: str, fraction: float = 0.02,
                    salt: str = "sample") -> DataFrame:
    """A repeatable sample of corpus rows by comment id."""
    c = corpus_table(Workspace(spark, tables_dir))
    return sample_by_key(c, "id", fraction, salt).select(
        "id", "created_utc", "author_flair_text", "comment_score", "submission_id", "title", "submission_score")


def latest_comment_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently crawled version of each comment, columns unchanged."""
    return versions.latest_comment_versions(Workspace(spark, tables_dir).table("comments"))


def latest_submission_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently crawled version of each thread, columns unchanged."""
    return versions.latest_submission_versions(Workspace(spark, tables_dir).table("submissions"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw label value of each target, with how the job reads the value."""
    return quality.label_distribution(Workspace(spark, tables_dir).table("sentiment_labels"))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments labelled more than once with differing values, per target."""
    return quality.label_conflicts(Workspace(spark, tables_dir).table("sentiment_labels"))


def thread_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct comments and authors and creation range per link id."""
    return quality.thread_activity_summary(Workspace(spark, tables_dir).table("comments"))


def repeated_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact body texts posted under two or more comment ids."""
    return quality.repeated_bodies(Workspace(spark, tables_dir).table("comments"))


def unmatched_flairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flair texts that are not exact state names, with the state each nearly matches."""
    return quality.unmatched_flairs(Workspace(spark, tables_dir).table("comments"))


def author_state_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whose state flairs name two or more different states."""
    return quality.author_state_consistency(Workspace(spark, tables_dir).table("comments"))


def validate_comment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment rows breaking each basic data rule, one row per rule."""
    ws = Workspace(spark, tables_dir)
    return quality.validate_comment_records(ws.table("comments"), ws.table("submissions"))


# ---------------------------------------------------------------- raw JSON lines

def extract_comment_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded ``body`` of every raw line that is a JSON object."""
    return raw_lines.extract_bodies(Workspace(spark, tables_dir).table("comment_lines"))


def ingested_lines(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    return raw_lines.ingest_lines(ws.table("comment_lines"), ws.path("comment_lines"))


def ingest_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the usable raw lines (working copy reused on restart)."""
    return ingested_lines(Workspace(spark, tables_dir))[0]


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be loaded or carry mistyped fields, with the first reason."""
    return ingested_lines(Workspace(spark, tables_dir))[1]


def merged_comments(ws: Workspace) -> DataFrame:
    """Latest comment versions merged with the newer raw dump, written once."""
    from stancekit.sources.files import materialize

    def build():
        comments = ws.table("comments")
        rows, _ = ingested_lines(ws)
        return versions.upsert_lines(versions.latest_comment_versions(comments), rows, versions.latest_crawls(comments))

    return materialize(ws.spark, build, ws.path("merged_comments"))


def upsert_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the raw dump into the comment table by id; the merged table is written."""
    return merged_comments(Workspace(spark, tables_dir))


def purge_withdrawn_comments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all tables without the comments that were deleted at the source; removed rows per id and table.

    Covers comments, raw lines, labels, votes and the saved scoring corpus. The
    cleaned tables lie in ``out_dir``; cleaned lines also have a ``comment_id``.
    """
    from stancekit.plans.modeling import corpus_table

    ws = Workspace(spark, tables_dir)
    out_dir = out_dir or ws.path("purged")
    ids = withdrawal.withdrawn_ids(merged_comments(ws))
    removed = withdrawal.purge({
        "comments": (ws.table("comments"), "id"),
        "comment_lines": (withdrawal.lines_with_ids(ws.table("comment_lines")), "comment_id"),
        "sentiment_labels": (ws.table("sentiment_labels"), "Input_id"),
        "label_votes": (ws.table("label_votes"), "Input_id"),
        "scoring_corpus": (corpus_table(ws), "id"),
    }, ids, out_dir)
    return removed.filter("table_name <> 'scoring_corpus'")


# ---------------------------------------------------------------- approximate and similarity

def copying_author_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors who post the same text as others within an hour, by group."""
    comments = Workspace(spark, tables_dir).table("comments").select("id", "body", "author", "created_utc", "retrieved_at")
    return copying.copying_author_groups(versions.latest_versions(comments))


def distinctive_state_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms that each state's commenters use more than those of all other states."""
    return state_terms.distinctive_state_terms(corpus_table(Workspace(spark, tables_dir)))


def approx_daily_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per UTC day (exact on small days)."""
    from stancekit.operators.approx import approx_distinct_per_day

    return approx_distinct_per_day(Workspace(spark, tables_dir).table("comments"), "author")


def approx_comment_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and approximate median, 90th and 99th percentile comment score per day."""
    from stancekit.operators.approx import approx_quantiles_per_day

    return approx_quantiles_per_day(Workspace(spark, tables_dir).table("comments"), "score")


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Approximate most frequent non-empty terms over all comment versions."""
    from stancekit.operators.approx import approx_top_terms as top_terms

    ws = Workspace(spark, tables_dir)
    docs = with_terms(_comment_versions(ws, "body").filter(F.col("body").isNotNull()), "body", "terms")
    return top_terms(docs, k)


def near_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment versions grouped into clusters of near copies (estimated Jaccard >= 0.8)."""
    from stancekit.functions.text import with_tokens
    from stancekit.operators.near_duplicates import near_duplicate_clusters as clusters

    ws = Workspace(spark, tables_dir)
    doc_key = F.concat_ws("|", "id", F.unix_micros("retrieved_at").cast("string")).alias("doc_key")
    docs = _spread_versions(ws, "body").filter(F.col("body").isNotNull()).select(doc_key, "body")
    out = clusters(with_tokens(docs, "body", "tokens").select("doc_key", "tokens"), "doc_key", "tokens")
    # The clusters hold only versions with a text, so the keys are found without reading the texts again.
    keys = _comment_versions(ws).select(doc_key, "id", "retrieved_at")
    return out.join(keys, "doc_key").select("id", "retrieved_at", F.col("cluster").alias("cluster_key"),
                                            "cluster_size")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the input tables
# registered as views under their names; the tests compare each job with its
# statement. Java regular-expression rules of the text filters are spelled out
# for RE2: '.' stops at every line terminator, '\s' is ASCII white space and
# '$' also matches before one final line terminator.

SQL_LABELS_LONG = """(SELECT Input_id, 'dem' AS target, labeldem AS label_value FROM sentiment_labels
  UNION ALL SELECT Input_id, 'gop', labelgop FROM sentiment_labels
  UNION ALL SELECT Input_id, 'djt', labeldjt FROM sentiment_labels)"""
SQL_KEPT = f"body IS NOT NULL AND NOT regexp_matches(body, '{QUOTE_RE2}') AND NOT regexp_matches(body, '{SARCASM_RE2}')"

LATEST_COMMENT_VERSIONS_SQL = """
SELECT id, body, link_id, created_utc, author, author_flair_text, score, subreddit, controversiality, gilded,
       edited, retrieved_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) AS rn FROM comments) WHERE rn = 1
"""

LATEST_SUBMISSION_VERSIONS_SQL = """
SELECT id, title, score, created_utc, author, num_comments, domain, subreddit, retrieved_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_at DESC) AS rn FROM submissions) WHERE rn = 1
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT target, label_value, count(*) AS rows,
       CASE WHEN label_value = '1' THEN 'positive' WHEN label_value = '-1' THEN 'negative' ELSE 'neither' END AS class
FROM {SQL_LABELS_LONG} GROUP BY target, label_value
"""

LABEL_CONFLICTS_SQL = f"""
SELECT Input_id, target, count(*) AS label_rows,
       count(DISTINCT label_value) + max(CASE WHEN label_value IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM {SQL_LABELS_LONG} GROUP BY Input_id, target
HAVING count(*) >= 2 AND count(DISTINCT label_value) + max(CASE WHEN label_value IS NULL THEN 1 ELSE 0 END) >= 2
"""

ORPHAN_COMMENTS_SQL = """
SELECT link_id, count(*) AS comment_rows, count(DISTINCT id) AS distinct_ids FROM comments c
WHERE link_id IS NULL OR NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = substr(c.link_id, 4))
GROUP BY link_id
"""

THREAD_ACTIVITY_SUMMARY_SQL = """
SELECT link_id, count(*) AS comment_rows, count(DISTINCT id) AS distinct_ids, count(DISTINCT author) AS distinct_authors,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM comments GROUP BY link_id
"""

REPEATED_BODIES_SQL = """
SELECT body, count(DISTINCT id) AS distinct_ids, count(*) AS comment_rows FROM comments
WHERE body IS NOT NULL GROUP BY body HAVING count(DISTINCT id) >= 2
"""

UNMATCHED_FLAIRS_SQL = f"""
WITH f AS (SELECT author_flair_text, count(*) AS comment_rows FROM comments
           WHERE author_flair_text IS NOT NULL AND author_flair_text NOT IN ({SQL_STATES}) GROUP BY author_flair_text),
s AS (SELECT unnest([{SQL_STATES}]) AS near_state)
SELECT f.author_flair_text, f.comment_rows, s.near_state FROM f LEFT JOIN s
ON translate(trim(f.author_flair_text, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(s.near_state, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

FLAG_QUOTES_AND_SARCASM_SQL = f"""
SELECT DISTINCT id, retrieved_at,
       CASE WHEN body IS NULL THEN NULL ELSE regexp_matches(body, '{QUOTE_RE2}') END AS is_quote,
       CASE WHEN body IS NULL THEN NULL ELSE regexp_matches(body, '{SARCASM_RE2}') END AS is_sarcasm
FROM comments
"""

QUOTE_SARCASM_DAILY_SHARE_SQL = f"""
WITH f AS (SELECT {SQL_DAY} AS date, regexp_matches(body, '{QUOTE_RE2}') AS q,
                  regexp_matches(body, '{SARCASM_RE2}') AS s FROM comments WHERE body IS NOT NULL)
SELECT date, count(*) AS comment_rows, sum(CASE WHEN q THEN 1 ELSE 0 END) AS quote_rows,
       sum(CASE WHEN s THEN 1 ELSE 0 END) AS sarcasm_rows, sum(CASE WHEN q OR s THEN 1 ELSE 0 END) AS dropped_rows
FROM f GROUP BY date
"""

CORPUS_ROW_COUNTS_SQL = f"""
WITH k AS (SELECT * FROM comments WHERE {SQL_KEPT}),
m AS (SELECT id AS sid, count(*) AS copies FROM submissions GROUP BY id)
SELECT (SELECT count(*) FROM comments) AS comment_rows,
       (SELECT count(*) FROM k) AS kept_rows,
       (SELECT coalesce(sum(m.copies), 0) FROM k JOIN m ON substr(k.link_id, 4) = m.sid) AS corpus_rows,
       (SELECT count(*) FROM k LEFT JOIN m ON substr(k.link_id, 4) = m.sid WHERE m.sid IS NULL) AS unmatched_rows
"""

VALIDATE_COMMENT_RECORDS_SQL = """
WITH c AS (SELECT *, regexp_full_match(coalesce(link_id, ''), 't3_[0-9a-z]+') AS ok FROM comments),
d AS (SELECT DISTINCT * FROM comments),
v AS (SELECT id, count(*) AS n FROM d GROUP BY id)
SELECT 'null_body' AS rule, count(*) FILTER (WHERE body IS NULL) AS rows FROM c
UNION ALL SELECT 'removed_body', count(*) FILTER (WHERE body IN ('[deleted]', '[removed]')) FROM c
UNION ALL SELECT 'blank_body', count(*) FILTER (WHERE regexp_full_match(body, '[ \t\r\n]*')) FROM c
UNION ALL SELECT 'bad_link_id', count(*) FILTER (WHERE NOT ok) FROM c
UNION ALL SELECT 'missing_thread', count(*) FILTER (
  WHERE ok AND NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = substr(c.link_id, 4))) FROM c
UNION ALL SELECT 'null_score', count(*) FILTER (WHERE score IS NULL) FROM c
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM comments) - (SELECT count(*) FROM d)
UNION ALL SELECT 'repeated_id', (SELECT count(*) FROM v WHERE n >= 2)
"""

SAMPLE_COMMENTS_SQL = f"""
SELECT c.id, c.created_utc, c.author_flair_text, c.score AS comment_score, s.id AS submission_id, s.title,
       s.score AS submission_score
FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id
WHERE {SQL_KEPT.replace('body', 'c.body')} AND {SQL_UNIT.format(x="'sample:' || c.id")} < 0.02::DOUBLE
"""

EXTRACT_COMMENT_BODIES_SQL = """
SELECT source_file, line_no,
       CASE WHEN json_type(line, '$.body') = 'VARCHAR' THEN json_extract_string(line, '$.body') END AS body
FROM comment_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

SQL_LINE_REASON = """
CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
     WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'unparsable'
     WHEN coalesce(json_type(line, '$.id'), '') <> 'VARCHAR' THEN 'missing_id'
     WHEN coalesce(json_type(line, '$.score'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
       OR coalesce(json_type(line, '$.created_utc'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
       OR coalesce(json_type(line, '$.retrieved_on'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_type'
END
"""


def _sql_str(f: str) -> str:
    return f"CASE WHEN json_type(line, '$.{f}') = 'VARCHAR' THEN json_extract_string(line, '$.{f}') END AS {f}"


def _sql_int(f: str, out: str | None = None) -> str:
    return (f"CASE WHEN json_type(line, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(line, '$.{f}') AS BIGINT) END AS {out or f}")


INGEST_COMMENT_LINES_SQL = f"""
WITH r AS (SELECT *, {SQL_LINE_REASON} AS reason FROM comment_lines)
SELECT source_file, line_no, {_sql_str('id')}, {_sql_str('body')}, {_sql_str('link_id')}, {_sql_int('created_utc')},
       {_sql_str('author')}, {_sql_str('author_flair_text')}, {_sql_int('score')}, {_sql_str('subreddit')},
       {_sql_int('retrieved_on')}, {_sql_int('edited', 'edited_utc')}
FROM r WHERE reason IS NULL OR reason = 'bad_type'
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT source_file, line_no, reason FROM (SELECT *, {SQL_LINE_REASON} AS reason FROM comment_lines)
WHERE reason IS NOT NULL
"""

UPSERT_COMMENT_LINES_SQL = f"""
WITH stored AS ({LATEST_COMMENT_VERSIONS_SQL}),
lines AS ({INGEST_COMMENT_LINES_SQL}),
inc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, source_file DESC,
                                                    line_no DESC) AS rn
                       FROM lines WHERE retrieved_on IS NOT NULL) WHERE rn = 1),
j AS (SELECT coalesce(s.id, i.id) AS id, s.body AS s_body, s.link_id AS s_link_id, s.created_utc AS s_created_utc,
             s.author AS s_author, s.author_flair_text AS s_flair, s.score AS s_score, s.subreddit AS s_subreddit,
             s.edited AS s_edited, s.retrieved_at AS s_retrieved_at, i.*,
             (i.id IS NOT NULL AND (s.id IS NULL OR i.retrieved_on * 1000000 >= epoch_us(s.retrieved_at))) AS take_in
      FROM stored s FULL OUTER JOIN inc i ON s.id = i.id)
SELECT id,
       CASE WHEN take_in THEN body ELSE s_body END AS body,
       CASE WHEN take_in THEN link_id ELSE s_link_id END AS link_id,
       CASE WHEN take_in THEN created_utc ELSE s_created_utc END AS created_utc,
       CASE WHEN take_in THEN author ELSE s_author END AS author,
       CASE WHEN take_in THEN author_flair_text ELSE s_flair END AS author_flair_text,
       CASE WHEN take_in THEN score ELSE s_score END AS score,
       CASE WHEN take_in THEN subreddit ELSE s_subreddit END AS subreddit,
       CASE WHEN take_in THEN edited_utc ELSE s_edited END AS edited,
       CASE WHEN take_in THEN make_timestamp(retrieved_on * 1000000) ELSE s_retrieved_at END AS retrieved_at,
       CASE WHEN take_in THEN 'lines' ELSE 'table' END AS source
FROM j
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH ids AS (SELECT DISTINCT l.Input_id AS comment_id FROM comments c JOIN sentiment_labels l ON c.id = l.Input_id
             WHERE c.body IS NOT NULL),
cls AS (SELECT unnest(['positive', 'negative']) AS classifier)
SELECT comment_id, classifier,
       CASE WHEN {SQL_UNIT.format(x="'split-' || classifier || ':' || comment_id")} < 0.5::DOUBLE
            THEN 'train' ELSE 'test' END AS split
FROM ids, cls
"""

APPROX_COMMENT_SCORE_QUANTILES_SQL = f"""
SELECT {SQL_DAY} AS date, count(*) AS n FROM comments WHERE score IS NOT NULL GROUP BY date
"""

AUTHOR_STATE_CONSISTENCY_SQL = f"""
SELECT author, count(DISTINCT author_flair_text) AS distinct_states, count(*) AS state_rows FROM comments
WHERE author IS NOT NULL AND author <> '[deleted]' AND author_flair_text IN ({SQL_STATES})
GROUP BY author HAVING count(DISTINCT author_flair_text) >= 2
"""

SQL_VERSIONS = "(SELECT DISTINCT id, retrieved_at, body FROM comments)"

CLEAN_COMMENT_TEXT_SQL = "WITH " + terms_sql(SQL_VERSIONS, ["id", "retrieved_at"]) + """
SELECT id, retrieved_at, CASE WHEN body IS NULL THEN NULL ELSE array_to_string(toks, ' ') END AS parsed,
       CASE WHEN body IS NULL THEN NULL ELSE array_to_string(uni, ' ') END AS unigrams,
       CASE WHEN body IS NULL THEN NULL ELSE array_to_string(bi, ' ') END AS bigrams,
       CASE WHEN body IS NULL THEN NULL ELSE array_to_string(tri, ' ') END AS trigrams
FROM cleaned
"""

COMMENT_TERMS_SQL = "WITH " + terms_sql(SQL_VERSIONS, ["id", "retrieved_at"]) + """
SELECT id, retrieved_at, terms FROM cleaned
"""

CORPUS_TERM_FREQUENCY_SQL = "WITH " + terms_sql(
    "(SELECT DISTINCT id, retrieved_at, body FROM comments WHERE body IS NOT NULL)", ["id", "retrieved_at"]) + """,
t AS (SELECT id || '|' || CAST(epoch_us(retrieved_at) AS VARCHAR) AS doc, unnest(terms) AS term FROM cleaned)
SELECT term, count(DISTINCT doc) AS doc_count, count(*) AS occurrences FROM t GROUP BY term
HAVING count(DISTINCT doc) >= 10
"""

ORACLE_SQL = {
    "clean_comment_text": CLEAN_COMMENT_TEXT_SQL,
    "comment_terms": COMMENT_TERMS_SQL,
    "corpus_term_frequency": CORPUS_TERM_FREQUENCY_SQL,
    "author_state_consistency": AUTHOR_STATE_CONSISTENCY_SQL,
    "latest_comment_versions": LATEST_COMMENT_VERSIONS_SQL,
    "latest_submission_versions": LATEST_SUBMISSION_VERSIONS_SQL,
    "label_distribution": LABEL_DISTRIBUTION_SQL,
    "label_conflicts": LABEL_CONFLICTS_SQL,
    "orphan_comments": ORPHAN_COMMENTS_SQL,
    "thread_activity_summary": THREAD_ACTIVITY_SUMMARY_SQL,
    "repeated_bodies": REPEATED_BODIES_SQL,
    "unmatched_flairs": UNMATCHED_FLAIRS_SQL,
    "flag_quotes_and_sarcasm": FLAG_QUOTES_AND_SARCASM_SQL,
    "quote_sarcasm_daily_share": QUOTE_SARCASM_DAILY_SHARE_SQL,
    "corpus_row_counts": CORPUS_ROW_COUNTS_SQL,
    "validate_comment_records": VALIDATE_COMMENT_RECORDS_SQL,
    "sample_comments": SAMPLE_COMMENTS_SQL,
    "extract_comment_bodies": EXTRACT_COMMENT_BODIES_SQL,
    "ingest_comment_lines": INGEST_COMMENT_LINES_SQL,
    "streaming_ingest_comment_lines": INGEST_COMMENT_LINES_SQL,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES_SQL,
    "upsert_comment_lines": UPSERT_COMMENT_LINES_SQL,
    "streaming_latest_versions": LATEST_COMMENT_VERSIONS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
}
