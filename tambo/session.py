"""Session-level helpers: where jobs may write, and how to build a session.

Jobs that persist tables or cut lineage write under the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only a local session (tests, a
laptop) may fall back to a private temporary folder; on a cluster an unset
checkpoint folder is an error, because a machine-local folder would vanish with
the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a private temporary folder is created and registered as
    the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) so that checkpoints survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="tambo-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, job-owned folder under the shared root (never reused)."""
    return f"{shared_root(spark)}/tambo-work/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "tambo", master: str | None = None, cpus: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting handles hot companies. The UI stays off. Only
    a local session (``cpus`` given, or a ``local`` master) gets a shuffle
    partition count sized to its cores; on a cluster the cluster's setting is
    kept and adaptive execution coalesces from it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    elif cpus:
        builder = builder.master(f"local[{cpus}]")
    if cpus or (master or "").startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(max(8, cpus or 8)))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
