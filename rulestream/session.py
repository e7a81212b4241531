"""Session settings the engine relies on, and where it keeps its own tables."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job here assumes.

    Times are read and written as UTC text, so the session zone must be UTC
    before any cast or format.  AQE stays on so shuffle sizes and skewed joins
    are re-planned at run time.

    A compiled rule set makes long generated methods.  The JVM does not
    JIT-compile methods over 8000 bytes of bytecode, so whole-stage code above
    that size would run interpreted; with the limit at 8000 such a stage falls
    back to per-operator generated code, which splits expressions into small
    methods the JIT does compile (about twice as fast for rule matching).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write and for lineage cuts.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint folder).  Only when neither is set in a local-mode
    session, as in tests, a fresh local folder is made and registered as
    checkpoint folder; a cluster session without the setting is an error,
    since executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="rulestream-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root, for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def estimated_bytes(df) -> int | None:
    """Catalyst's size estimate of a DataFrame's plan (file sizes for a scan), without running a job.

    None when no estimate is available, as for streams.
    """
    if df.isStreaming:
        return None
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def parallelism_for(df, bytes_per_task: int, most: int) -> int:
    """How many tasks ``df`` is worth: one per ``bytes_per_task`` of estimated size, 1 to ``most``."""
    size = estimated_bytes(df)
    if size is None:
        return most
    return max(1, min(most, -(-size // bytes_per_task)))


def materialize(df, name: str):
    """Write ``df`` as a parquet table in a fresh folder of the work root and read it back.

    Cuts the lineage like a checkpoint, in a columnar format: later readers
    scan only the columns they use.  The folder is new for every call.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
