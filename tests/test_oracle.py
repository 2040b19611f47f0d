"""Each query with a SQL statement of its result equals DuckDB over the same tables."""

from __future__ import annotations

import pytest

from meridian.plans import census, devices, regression, runs, telemetry, tenants
from tests.frames import assert_same_rows

CASES = [
    (telemetry.recent_device_ips, telemetry.RECENT_DEVICE_IPS_SQL),
    (telemetry.device_ip_usage, telemetry.DEVICE_IP_USAGE_SQL),
    (telemetry.rank_device_ips, telemetry.RANK_DEVICE_IPS_SQL),
    (telemetry.address_anchor_enrichment, telemetry.ADDRESS_ANCHOR_ENRICHMENT_SQL),
    (telemetry.anchor_device_counts, telemetry.ANCHOR_DEVICE_COUNTS_SQL),
    (telemetry.activity_quality_report, telemetry.ACTIVITY_QUALITY_REPORT_SQL),
    (telemetry.activity_retention, telemetry.ACTIVITY_RETENTION_SQL),
    (telemetry.device_address_churn, telemetry.DEVICE_ADDRESS_CHURN_SQL),
    (telemetry.extract_daily_activity, telemetry.EXTRACT_DAILY_ACTIVITY_SQL),
    (telemetry.extract_backfill_activity, telemetry.EXTRACT_BACKFILL_ACTIVITY_SQL),
    (telemetry.attach_device_scores, telemetry.ATTACH_DEVICE_SCORES_SQL),
    (telemetry.coerce_score_text, telemetry.COERCE_SCORE_TEXT_SQL),
    (telemetry.score_join_diagnostics, telemetry.SCORE_JOIN_DIAGNOSTICS_SQL),
    (telemetry.score_verdict_consistency, telemetry.SCORE_VERDICT_CONSISTENCY_SQL),
    (telemetry.recent_ips_with_scores, telemetry.RECENT_IPS_WITH_SCORES_SQL),
    (telemetry.backfill_runs_frame, telemetry.DAILY_RUNS_SQL),
    (runs.scheduled_device_ip_run, telemetry.DAILY_RECENT_DEVICE_IPS_SQL),
    (runs.backfill_runs, telemetry.DAILY_RUNS_SQL),
    (devices.snapshot_range_rows, devices.SNAPSHOT_RANGE_ROWS_SQL),
    (devices.latest_device_snapshot, devices.LATEST_DEVICE_SNAPSHOT_SQL),
    (devices.extract_monthly_devices, devices.EXTRACT_MONTHLY_DEVICES_SQL),
    (devices.tenant_monthly_device_counts, devices.TENANT_MONTHLY_DEVICE_COUNTS_SQL),
    (devices.monthly_devices_backfill_frame, devices.MONTHLY_DEVICES_BACKFILL_SQL),
    (runs.monthly_devices_backfill, devices.MONTHLY_DEVICES_BACKFILL_SQL),
    (census.exact_demographic_counts, census.EXACT_DEMOGRAPHIC_COUNTS_SQL),
    (census.subject_counts_by_dimensions, census.SUBJECT_COUNTS_BY_DIMENSIONS_SQL),
    (census.rarest_demographic_cells, census.RAREST_DEMOGRAPHIC_CELLS_SQL),
    (census.largest_demographic_cells, census.LARGEST_DEMOGRAPHIC_CELLS_SQL),
    (census.profile_reidentification, census.PROFILE_REIDENTIFICATION_SQL),
    (census.unique_demographic_cells, census.UNIQUE_DEMOGRAPHIC_CELLS_SQL),
    (regression.training_table_validation, regression.TRAINING_TABLE_VALIDATION_SQL),
    (census.reidentification_risk_by_attributes, census.REIDENTIFICATION_RISK_SQL),
    (devices.snapshot_feed_report, devices.SNAPSHOT_FEED_REPORT_SQL),
    (tenants.tenant_piracy_report, tenants.TENANT_PIRACY_REPORT_SQL),
    (tenants.network_attribution_report, tenants.NETWORK_ATTRIBUTION_REPORT_SQL),
    (regression.training_split, regression.TRAINING_SPLIT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_sql(spark, query, sql, folder_name):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(query(spark, folder), folder, sql)
