"""Sinks: clustered, dated, privacy-tagged outputs with retention."""

from meridian.sinks.writers import (
    DEVICE_DATA_CATEGORY,
    INTERMEDIATE_RETENTION_DAYS,
    OUTPUT_RETENTION_DAYS,
    cluster_by_hash,
    cluster_by_range,
    dataset_root,
    read_live_outputs,
    resolve_run_mode,
    retention_report,
    tag_privacy,
    with_retries,
    write_bucketed_table,
    write_clustered,
    write_dated,
    write_dates,
    write_hash_clustered,
    write_intermediate,
    write_output,
    write_partitions,
    write_table,
)

__all__ = [
    "DEVICE_DATA_CATEGORY",
    "INTERMEDIATE_RETENTION_DAYS",
    "OUTPUT_RETENTION_DAYS",
    "cluster_by_hash",
    "cluster_by_range",
    "dataset_root",
    "read_live_outputs",
    "resolve_run_mode",
    "retention_report",
    "tag_privacy",
    "with_retries",
    "write_bucketed_table",
    "write_clustered",
    "write_dated",
    "write_dates",
    "write_hash_clustered",
    "write_intermediate",
    "write_output",
    "write_partitions",
    "write_table",
]
