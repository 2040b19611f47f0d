"""Incremental jobs over a stream of daily activity files, restartable from a checkpoint."""

from meridian.streaming.incremental import (
    activity_stream,
    compact_daily_usage,
    compact_ip_usage,
    read_activity_extract,
    read_incremental_device_ips,
    read_ip_usage,
    run_to_completion,
    start_activity_extract,
    start_incremental_device_ips,
    start_ip_usage,
)
from meridian.streaming.settled import read_settled_usage, start_settled_usage

__all__ = [
    "activity_stream",
    "compact_daily_usage",
    "compact_ip_usage",
    "read_activity_extract",
    "read_incremental_device_ips",
    "read_ip_usage",
    "read_settled_usage",
    "run_to_completion",
    "start_activity_extract",
    "start_incremental_device_ips",
    "start_ip_usage",
    "start_settled_usage",
]
