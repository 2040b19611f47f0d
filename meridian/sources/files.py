"""Small text files on the shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a new text file that readers see whole or not at all; False if there is one already."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = new_path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return False
    fs.mkdirs(target.getParent())
    draft = new_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False
