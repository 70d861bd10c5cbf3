"""Catalog and change-impact jobs with reference SQL return the same rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from windowmart.jobs import catalog

PAIRS = [
    (catalog.widening_resolution, catalog.WIDENING_RESOLUTION_SQL),
    (catalog.table_freshness_report, catalog.TABLE_FRESHNESS_REPORT_SQL),
    (catalog.event_time_column_check, catalog.EVENT_TIME_COLUMN_CHECK_SQL),
    (catalog.schema_snapshot_diff, catalog.SCHEMA_SNAPSHOT_DIFF_SQL),
    (catalog.schema_change_history, catalog.SCHEMA_CHANGE_HISTORY_SQL),
    (catalog.breaking_references, catalog.BREAKING_REFERENCES_SQL),
    (catalog.change_summary, catalog.CHANGE_SUMMARY_SQL),
    (catalog.change_gate_check, catalog.CHANGE_GATE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_catalog_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
