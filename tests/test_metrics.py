"""Counter timeline and alerts against a brute-force computation over built samples."""

import datetime as dt
import shutil
from collections import defaultdict

import pytest

from salvage import jobs
from salvage.operators import metrics

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def samples(spark):
    rows = [
        ("r1", T0 + dt.timedelta(seconds=10), "fetched", 5),
        ("r1", T0 + dt.timedelta(seconds=170), "fetched", 9),
        ("r1", T0 + dt.timedelta(seconds=170), "fetched", 9),  # repeated delivery
        ("r2", T0 + dt.timedelta(seconds=179), "fetched", 4),
        ("r2", T0 + dt.timedelta(seconds=180), "fetched", 6),  # first instant of the next bucket
        ("r1", T0 + dt.timedelta(seconds=30), "discarded_routed_to_manual", 150),
        ("r2", T0 + dt.timedelta(seconds=40), "discarded_routed_to_manual", 20),
        ("r3", T0 + dt.timedelta(seconds=400), "failed", 1),
        ("r1", T0 - dt.timedelta(seconds=5), "Fetched", 2),  # other case, earlier than all
    ]
    return rows, spark.createDataFrame(rows, "run_id string, ts timestamp, metric string, value bigint")


def brute_timeline(rows, width):
    per_run = defaultdict(int)
    for run, ts, metric, value in set(rows):
        secs = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
        key = (metric, secs - secs % width, run)
        per_run[key] = max(per_run.get(key, value), value)
    out = defaultdict(int)
    for (metric, start, _), v in per_run.items():
        out[(metric, start)] += v
    return dict(out)


def test_counter_timeline_matches_brute_force(spark):
    rows, df = samples(spark)
    got = {
        (r["metric"], int(r["bucket_start"].replace(tzinfo=dt.timezone.utc).timestamp())): r["value"]
        for r in metrics.counter_timeline(df, 180).collect()
    }
    assert got == brute_timeline(rows, 180)


def test_manual_volume_breach(spark):
    _, df = samples(spark)
    got = [(r["bucket_start"], r["value"]) for r in metrics.manual_volume_breaches(df, 100, 300, 0).collect()]
    assert got == [(T0, 170)]


def test_run_failure_breach(spark):
    _, df = samples(spark)
    got = metrics.run_failure_breaches(df, 300).collect()
    assert [r["bucket_start"] for r in got] == [T0 + dt.timedelta(seconds=300)]


@pytest.mark.parametrize("files", [1, 3])
def test_streamed_timeline_reads_a_file_or_a_folder_of_files(spark, tmp_path, files):
    _, df = samples(spark)
    table, written = tmp_path / "run_metrics.parquet", tmp_path / "written"
    df.repartition(files).write.parquet(str(written))
    if files == 1:
        shutil.copy(next(written.glob("part-*.parquet")), table)
    else:
        shutil.copytree(written, table)
    streamed, whole = (job(spark, str(tmp_path)).collect() for job in (jobs.stream_counter_timeline, jobs.counter_timeline))
    key = lambda r: (r["metric"], r["bucket_start"])
    assert sorted((*key(r), r["value"]) for r in streamed) == sorted((*key(r), r["value"]) for r in whole)
