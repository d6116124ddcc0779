"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Timestamps are read and written as UTC instants; date formatting must not shift them."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if one is configured."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at the configured shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local
    session without that setting (tests, a laptop) gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        value = tempfile.mkdtemp(prefix="salvage-checkpoint-")
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the written copy.

    Used after the expensive per-row recovery so that later filters cannot
    re-inline it and lost executors do not recompute it.

    Such work is long expressions. Compiled as one method for a whole stage
    they exceed what Java can compile and are interpreted, many times slower;
    compiled for each projection they are split into short methods.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    whole_stage = spark.conf.get("spark.sql.codegen.wholeStage")
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.codegen.wholeStage", whole_stage)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one materialised intermediate."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{root}/salvage-{name}-{uuid.uuid4().hex}"


def store_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps its tables: below ``spark.salvage.store`` from run to run, or in a fresh folder if that is unset."""
    kept = spark.conf.get("spark.salvage.store", None)
    if kept:
        return f"{kept.rstrip('/')}/{name}"
    ensure_checkpoint_dir(spark)
    return scratch_path(spark, name)
