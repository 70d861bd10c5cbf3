"""Each job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from windowmart.jobs import devices, marts, revenue

PAIRS = [
    (marts.stg_customers, marts.STG_CUSTOMERS_SQL),
    (marts.stg_orders, marts.STG_ORDERS_SQL),
    (marts.dim_customers, marts.DIM_CUSTOMERS_SQL),
    (marts.fct_orders, marts.FCT_ORDERS_SQL),
    (marts.customer_order_marts_build, marts.CUSTOMER_ORDER_MARTS_BUILD_SQL),
    (marts.customer_order_marts_as_described, marts.CUSTOMER_ORDER_MARTS_AS_DESCRIBED_SQL),
    (marts.customer_order_marts_refresh, marts.CUSTOMER_ORDER_MARTS_REFRESH_SQL),
    (marts.view_materialize, marts.VIEW_MATERIALIZE_SQL),
    (marts.table_materialize, marts.TABLE_MATERIALIZE_SQL),
    (marts.additive_change_rebuild, marts.ADDITIVE_CHANGE_REBUILD_SQL),
    (marts.raw_orders_validation, marts.RAW_ORDERS_VALIDATION_SQL),
    (marts.daily_revenue_by_status, marts.DAILY_REVENUE_BY_STATUS_SQL),
    (marts.customer_order_totals, marts.CUSTOMER_ORDER_TOTALS_SQL),
    (marts.window_bounded_join, marts.WINDOW_BOUNDED_JOIN_SQL),
    (revenue.orders_daily, revenue.ORDERS_DAILY_SQL),
    (revenue.batch_scoped_read, revenue.BATCH_SCOPED_READ_SQL),
    (revenue.widened_read, revenue.WIDENED_READ_SQL),
    (revenue.per_upstream_read, revenue.PER_UPSTREAM_READ_SQL),
    (revenue.call_site_widened_read, revenue.CALL_SITE_WIDENED_READ_SQL),
    (revenue.window_bounds_filter, revenue.WINDOW_BOUNDS_FILTER_SQL),
    (revenue.widened_read_forms_check, revenue.WIDENED_READ_FORMS_CHECK_SQL),
    (revenue.revenue_batch_scoped, revenue.REVENUE_BATCH_SCOPED_SQL),
    (revenue.revenue_widened, revenue.REVENUE_WIDENED_SQL),
    (revenue.trailing_7d_revenue, revenue.TRAILING_7D_REVENUE_SQL),
    (revenue.trailing_revenue_month_entry, revenue.TRAILING_REVENUE_MONTH_ENTRY_SQL),
    (revenue.customer_trailing_7d_revenue, revenue.CUSTOMER_TRAILING_7D_REVENUE_SQL),
    (revenue.plain_vs_widened_revenue_gap, revenue.PLAIN_VS_WIDENED_REVENUE_GAP_SQL),
    (revenue.output_reconciliation, revenue.OUTPUT_RECONCILIATION_SQL),
    (devices.events_daily, devices.EVENTS_DAILY_SQL),
    (devices.device_daily_count, devices.DEVICE_DAILY_COUNT_SQL),
    (devices.device_event_type_daily_count, devices.DEVICE_EVENT_TYPE_DAILY_COUNT_SQL),
    (devices.device_trailing_3d_count, devices.DEVICE_TRAILING_3D_COUNT_SQL),
    (devices.device_moving_avg_rows, devices.DEVICE_MOVING_AVG_ROWS_SQL),
    (devices.device_smoothed_lookahead, devices.DEVICE_SMOOTHED_LOOKAHEAD_SQL),
    (devices.rows_vs_days_frame_gap, devices.ROWS_VS_DAYS_FRAME_GAP_SQL),
    (devices.raw_events_validation, devices.RAW_EVENTS_VALIDATION_SQL),
    (devices.late_arrival_lag_profile, devices.LATE_ARRIVAL_LAG_PROFILE_SQL),
    (devices.late_rows_by_ingest_day, devices.LATE_ROWS_BY_INGEST_DAY_SQL),
    (devices.device_streak_lengths, devices.DEVICE_STREAK_LENGTHS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
