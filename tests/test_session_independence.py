"""Results that must not depend on the session's time zone, failed runs or huge counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from windowmart.functions.rows import replicate
from windowmart.jobs import chains, devices, marts, revenue
from windowmart.session import session_conf
from windowmart.sources.seeds import load_seed
from windowmart.sources.sinks import Warehouse

JOBS = {
    "events_daily": devices.events_daily,
    "device_daily_count": devices.device_daily_count,
    "device_trailing_3d_count": devices.device_trailing_3d_count,
    "raw_events_validation": devices.raw_events_validation,
    "per_upstream_read": revenue.per_upstream_read,
    "window_bounded_join": marts.window_bounded_join,
    "mid_chain_anchored_backfill": chains.mid_chain_anchored_backfill,
    "late_data_repair": chains.late_data_repair,
}


@pytest.mark.parametrize("name", JOBS)
def test_equal_rows_in_every_time_zone(spark, sf_small, name):
    found = []
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        with session_conf(spark, {"spark.sql.session.timeZone": zone}):
            found.append(sorted(map(str, JOBS[name](spark, sf_small).collect())))
    assert found[0] and found[0] == found[1] == found[2]


def test_counts_beyond_an_int(spark):
    rows = spark.createDataFrame([("x", 3_000_000_000), ("y", 0)], "k string, n bigint")
    assert replicate(rows, "n").limit(1).count() == 1
    small = spark.createDataFrame([("x", 7), ("y", 1)], "k string, n bigint")
    got = sorted((r["k"], r["_copy"]) for r in replicate(small, "n", chunk=3).collect())
    assert got == [("x", k) for k in range(1, 8)] + [("y", 1)]


def test_failed_run_keeps_the_table(spark):
    wh = Warehouse.fresh(spark, "failing")
    wh.replace_table("t", spark.range(3))
    with pytest.raises(Exception, match="made up"):
        wh.replace_table("t", spark.range(5).select(F.raise_error(F.lit("made up")).cast("bigint").alias("id")))
    assert wh.read("t").count() == 3
    wh.replace_table("t", wh.read("t").withColumn("day", F.lit(dt.date(2026, 1, 1))))
    assert wh.read("t").columns == ["id", "day"]
    assert [r.object_name for r in wh.tables().collect()] == ["t"]


def test_view_shows_changed_files(spark, tmp_path):
    path = f"{tmp_path}/raw_customers.parquet"
    row = spark.createDataFrame([(1, "A", "B", "a@b", None)], "id bigint, first_name string, last_name string, email string, updated_at timestamp_ntz")
    row.write.parquet(path)
    view = marts.view_materialize(spark, str(tmp_path))
    assert view.count() == 1
    row.write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)
    assert marts.view_materialize(spark, str(tmp_path)).count() == 2


def test_bad_value_in_any_column_fails_the_seed(spark, tmp_path):
    (tmp_path / "seed.csv").write_text("id,n\n1,2\n2,three\n")
    with pytest.raises(Exception):
        load_seed(spark, str(tmp_path / "seed.csv"), spark.createDataFrame([], "id int, n int").schema).select("id").count()
