"""Session helpers: a tuned local session for tests and tools, and the shared folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "peakreel",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time; the session
    time zone is UTC so that timestamps render the same everywhere.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), the same in every session, so a later run
    finds what an earlier one wrote. A job never falls back to a machine-local
    folder: without a shared folder it asks for an explicit output path.
    """
    # Spark checkpoints into a new sub-folder of the named folder in every session.
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or os.path.dirname(
        spark.sparkContext.getCheckpointDir() or "")
    if not folder:
        raise ValueError("no shared folder: set spark.checkpoint.dir or pass an output path")
    return folder.rstrip("/")


def job_dir(spark: SparkSession, name: str, out_dir: str | None = None, source: str | None = None) -> str:
    """Output folder of a job: the given one, else ``<shared folder>/<name>-<source key>``.

    The default folder is keyed by the input folder, so resumable jobs (backfills,
    merges, streams with checkpoints) resume only over the same input and never
    mix the results of different inputs.
    """
    if out_dir:
        return out_dir.rstrip("/")
    suffix = "-" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12] if source else ""
    return os.path.join(shared_dir(spark), name + suffix)
