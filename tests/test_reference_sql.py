"""Each job over the sf0.01 tables against its reference SQL, run in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from stancekit.plans import modeling, tables
from tests.conftest import data_root

JOBS = {
    **{k: (getattr(tables, k), v) for k, v in tables.ORACLE_SQL.items() if not k.startswith("streaming_")
       and k != "train_test_split"},
    "train_test_split": (modeling.train_test_split_table, tables.ORACLE_SQL["train_test_split"]),
    **{k: (getattr(modeling, {"fit_vocabulary": "fit_vocabulary_table"}.get(k, k)), v)
       for k, v in modeling.ORACLE_SQL.items()},
}
NAMES = sorted(JOBS)


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck():
    folder = os.path.join(data_root(), "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("comments", "submissions", "sentiment_labels", "comment_lines", "state_shapes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, duck, name):
    folder = os.path.join(data_root(), "sf0.01")
    job, sql = JOBS[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
