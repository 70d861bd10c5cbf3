"""Chain builds, backfills, cascades and repairs equal SQL over the raw tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from windowmart.jobs import chains

PAIRS = [
    (chains.device_activity_build_as_written, chains.DEVICE_ACTIVITY_BUILD_AS_WRITTEN_SQL),
    (chains.device_activity_build_as_described, chains.DEVICE_ACTIVITY_BUILD_AS_DESCRIBED_SQL),
    (chains.microbatch_range_run, chains.MICROBATCH_RANGE_RUN_SQL),
    (chains.anchored_backfill, chains.ANCHORED_BACKFILL_SQL),
    (chains.mid_chain_anchored_backfill, chains.MID_CHAIN_ANCHORED_BACKFILL_SQL),
    (chains.forward_cascade_run, chains.FORWARD_CASCADE_RUN_SQL),
    (chains.rolling_revenue_build, chains.ROLLING_REVENUE_BUILD_SQL),
    (chains.weekly_batch_run, chains.WEEKLY_BATCH_RUN_SQL),
    (chains.activity_and_revenue_build, chains.ACTIVITY_AND_REVENUE_BUILD_SQL),
    (chains.event_fixes_merge, chains.EVENT_FIXES_MERGE_SQL),
    (chains.incremental_range_replace, chains.INCREMENTAL_RANGE_REPLACE_SQL),
    (chains.touched_days_detection, chains.TOUCHED_DAYS_DETECTION_SQL),
    (chains.repair_range_plan, chains.REPAIR_RANGE_PLAN_SQL),
    (chains.late_data_repair, chains.LATE_DATA_REPAIR_SQL),
    (chains.incremental_vs_full_rebuild_check, chains.INCREMENTAL_VS_FULL_REBUILD_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_chain_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
