"""Jobs that plain SQL can state, compared with that SQL run by DuckDB over the same Parquet files."""

import os

import duckdb
import pandas as pd
import pytest

from salvage import jobs
from salvage.operators.metrics import CDC_PENDING_AGING_SQL, COUNTER_TIMELINE_SQL
from salvage.sources.tables import SCAN_DEAD_LETTERS_SQL


def duck(folder, tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def same(spark_df, expected: pd.DataFrame, keys):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    got = got.sort_values(keys).reset_index(drop=True)
    expected = expected.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], expected[c]
        if pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            a = pd.to_datetime(a).dt.tz_localize(None) if getattr(pd.to_datetime(a).dt, "tz", None) else pd.to_datetime(a)
            b = pd.to_datetime(b).dt.tz_localize(None) if getattr(pd.to_datetime(b).dt, "tz", None) else pd.to_datetime(b)
            assert (a.astype("datetime64[us]").fillna(pd.Timestamp(0)) == b.astype("datetime64[us]").fillna(pd.Timestamp(0))).all(), c
        else:
            assert a.astype(object).where(a.notna(), None).tolist() == b.astype(object).where(b.notna(), None).tolist(), c


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    """The smallest table set, and the copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    return path


def test_counter_timeline_matches_sql(spark, folder):
    same(jobs.counter_timeline(spark, folder), duck(folder, ["run_metrics"], COUNTER_TIMELINE_SQL), ["metric", "bucket_start"])


def test_scan_dead_letters_matches_sql(spark, folder):
    same(jobs.scan_dead_letters(spark, folder), duck(folder, ["dead_letters"], SCAN_DEAD_LETTERS_SQL), ["dlq_id"])


def test_cdc_pending_aging_matches_sql(spark, folder):
    same(
        jobs.cdc_pending_aging(spark, folder), duck(folder, ["cdc_pending"], CDC_PENDING_AGING_SQL),
        ["status", "error_type", "target_table", "bucket"],
    )
