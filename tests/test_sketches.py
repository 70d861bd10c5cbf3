"""Approximate metrics stay within their stated error of exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from tests.oracle import duckdb_rows
from windowmart.jobs import devices


@pytest.fixture(params=["sf_small", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_trailing_distinct_devices_within_five_percent(spark, data_dir):
    _, exact = duckdb_rows(
        data_dir,
        f"""
        WITH e AS (SELECT DISTINCT activity_date AS d, device_id
                   FROM ({devices.DEVICE_DAILY_COUNT_SQL}) c WHERE device_id IS NOT NULL)
        SELECT t.d, count(DISTINCT e.device_id)
        FROM (SELECT DISTINCT d FROM e) t JOIN e ON e.d BETWEEN t.d - 6 AND t.d
        GROUP BY t.d
        """,
    )
    want = dict(exact)
    got = {r[0]: r[1] for r in devices.approx_trailing_7d_active_devices(spark, data_dir).collect()}
    assert set(got) == set(want)
    for d, n in want.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


def test_daily_quantiles_within_rank_error(spark, data_dir):
    _, rows = duckdb_rows(data_dir, f"SELECT activity_date, event_count FROM ({devices.DEVICE_DAILY_COUNT_SQL}) c")
    by_day = defaultdict(list)
    for d, c in rows:
        by_day[d].append(c)
    got = {r[0]: (r[1], r[2]) for r in devices.approx_daily_count_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_day)
    for d, values in by_day.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[d]):
            at_most = bisect.bisect_right(values, v)
            at_least = n - bisect.bisect_left(values, v)
            assert v in values
            assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n, (d, q, v)


def test_heavy_hitters_bounds(spark, data_dir):
    _, rows = duckdb_rows(
        data_dir, "SELECT device_id, count(*) FROM raw_events WHERE device_id IS NOT NULL GROUP BY 1"
    )
    counts = dict(rows)
    total = sum(counts.values())
    got = {r[0]: (r[1], r[2]) for r in devices.approx_top_devices(spark, data_dir).collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    for k, (events, share) in got.items():
        assert counts[k] >= 0.009 * total
        assert abs(events - counts[k]) <= 0.001 * total
        assert share == pytest.approx(events / total)
