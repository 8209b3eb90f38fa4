"""Session helpers: building a session and finding shared folders for job state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def new_session(master: str | None = None, app_name: str = "staylens", shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    Adaptive execution stays on so that joins against dimensions switch to
    broadcast only when their measured size allows it, skewed join partitions
    are split at run time, and small shuffle outputs are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set on the
    SparkContext).  A job must not invent a machine-local folder, so this fails
    when neither is set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set (local runs and tests)."""
    if not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


@contextmanager
def wide_rows_compiled(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark fuses steps into one generated method only if the JVM compiles a method of that length.

    Expressions over some forty columns otherwise end up in a method of more than 8,000 bytes, which HotSpot interprets."""
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8000")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/staylens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the checkpoint root and return the table read back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (a reliable checkpoint runs it a second time to write it) and keeps the
    rows columnar, so later scans prune columns and push filters.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with wide_rows_compiled(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
