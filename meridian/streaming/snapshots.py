"""Compacted snapshots that readers see as a whole or not at all.

A compaction writes the days that changed into a folder of its own. Then a small
manifest, put in place by one rename, says which folder holds each day. Until
then readers use the manifest before it, so a compaction that dies between two
files changes nothing, and days without new rows are never written again.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.files import publish_text

DAY = "event_date"


class Snapshot(NamedTuple):
    """The last batch that a snapshot covers, and the folder of each day (``""``: rows that aren't kept by day)."""

    through: int
    folders: dict[str, str]


NOTHING = Snapshot(-1, {})


def latest_snapshot(spark: SparkSession, root: str | None) -> Snapshot:
    """The newest published snapshot, or ``NOTHING``."""
    if not root:
        return NOTHING
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/manifests")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    published = [int(name) for name in names if name.isdigit()]
    if not published:
        return NOTHING
    text = spark.read.text(f"{root.rstrip('/')}/manifests/{max(published):012d}", wholetext=True).first().value
    return Snapshot(max(published), json.loads(text))


def publish_snapshot(spark: SparkSession, root: str, snapshot: Snapshot) -> None:
    """Makes the snapshot the one that readers see."""
    publish_text(spark, f"{root.rstrip('/')}/manifests/{snapshot.through:012d}", json.dumps(snapshot.folders))


def by_day(days: Collection[str]):
    """Condition on the day's column that prunes folders; ``""`` stands for no day."""
    return F.coalesce(F.col(DAY).cast("string"), F.lit("")).isin(list(days))


def read_snapshot(spark: SparkSession, snapshot: Snapshot, days: Collection[str] | None = None) -> DataFrame | None:
    """The snapshot's rows, optionally of some days only; None if it has none."""
    folders = defaultdict(list)
    for day, folder in snapshot.folders.items():
        if days is None or day in days:
            folders[folder].append(day)
    found = None
    for folder, held in folders.items():
        rows = spark.read.parquet(folder)
        if DAY in rows.columns:
            rows = rows.where(by_day(held))
        found = rows if found is None else found.unionByName(rows)
    return found
