"""Session settings and the shared work folder.

Jobs that cut lineage or hand tables between steps write under the folder the
cluster names in ``spark.checkpoint.dir``: a location every executor can reach,
so a lost executor never takes an intermediate result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions;
# shuffle partitions aim at about 128 MB each after coalescing, and scans read
# splits of 256 MB. Set spark.sql.shuffle.partitions high (for example the
# largest shuffle's bytes / 128 MB) and let coalescing shrink small stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "meridian", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session has no local context; the setting is all there is
        sc = None
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
        if configured:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/meridian/{purpose}/{uuid.uuid4().hex}"
