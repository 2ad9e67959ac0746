"""The star schema on hand-written edge cases, in Paris time, and the build, reload and checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from quaystar.plans import analytics
from quaystar.plans.lost_property import LostPropertySources
from tests import edge_sources as edge


@pytest.fixture()
def paris(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.fixture(params=["UTC", "Europe/Paris", "America/New_York"])
def any_zone(request, spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.fixture()
def edge_dir(spark, scratch):
    return edge.write_sources(spark, scratch)


def _utc(y, mo, d, h, mi=0):
    return dt.datetime(y, mo, d, h, mi, tzinfo=dt.timezone.utc)


def test_table_sizes(spark, edge_dir):
    s = LostPropertySources(spark, edge_dir)
    assert s.stations.count() == 4
    assert s.time.count() == 8
    assert s.time.where("date_and_time is null").count() == 1
    assert s.loss_fact.count() == 4
    assert s.found_fact.count() == 6


def test_default_member_keeps_types(spark, edge_dir):
    s = LostPropertySources(spark, edge_dir)
    types = dict(s.stations.dtypes)
    assert types["station_latitude"] == "float" and types["station_number_of_platforms"] == "int"
    default = s.stations.where("station_id = 'NOT_A_STATION'").first()
    assert default.station_latitude == -999.0 and default.station_name == "NOT_A_STATION"
    alpha2 = s.stations.where("station_id = '0000000002'").first()
    assert alpha2.station_latitude is None and alpha2.station_longitude is None


def test_calendar_parts_do_not_depend_on_session_zone(any_zone, edge_dir):
    s = LostPropertySources(any_zone, edge_dir)
    rows = s.time.where("year = 2021").collect()
    assert len(rows) == 2
    new_year = [r for r in rows if r.hour == 0][0]
    assert (new_year.day, new_year.week, new_year.month, new_year.weekday) == (1, 53, 1, "Fri")
    clock_change = s.time.where("month = 3 and day = 29").select("hour").collect()
    assert sorted(r.hour for r in clock_change) == [1, 3, 10]


def test_temperatures_join_local_day(spark, edge_dir):
    fact = LostPropertySources(spark, edge_dir).loss_fact
    rows = {r.station_id: r for r in fact.collect()}
    a = rows["0000000001"]
    assert (a.min_temperature, a.max_temperature, a.avg_temperature) == (4.0, 12.0, 8.0)
    b = rows["0000000002"]
    assert (b.min_temperature, b.max_temperature, b.avg_temperature) == (9.0, 9.0, 8.0)
    c = rows["0000000003"]
    assert c.min_temperature == -2.5 and c.max_temperature is None
    d = rows["NOT_A_STATION"]
    assert d.min_temperature is None
    assert "0000000099" not in rows


def test_found_fact_repair_and_delay(spark, edge_dir):
    fact = LostPropertySources(spark, edge_dir).found_fact
    delays = sorted(
        (r.station_id, r.delay_before_recovery) for r in fact.collect() if r.delay_before_recovery is not None
    )
    assert delays == [("0000000001", 1.0), ("0000000002", 0.0), ("NOT_A_STATION", 1.5)]
    assert fact.select("found_id").distinct().count() == 6


def test_rankings_on_edge_cases(spark, edge_dir):
    assert [tuple(r) for r in analytics.top_stations_by_losses(spark, edge_dir).collect()] == [("Alpha", 2), ("Beta", 1)]
    assert [tuple(r) for r in analytics.top_years_by_losses(spark, edge_dir).collect()] == [(2020, 3), (2021, 1)]
    assert [tuple(r) for r in analytics.recovery_rate_by_station(spark, edge_dir).collect()] == [("Alpha", 50.0)]


def test_quality_report_passes(spark, edge_dir):
    rows = {(r.table_name, r.check_name): r for r in LostPropertySources(spark, edge_dir).quality_report().collect()}
    assert all(r.passed for r in rows.values())
    assert rows[("temperature", "min_le_max")].observed == 1.0
    assert rows[("declared_and_found", "declared_le_recovered")].observed == 1.0
    assert rows[("stations", "platforms_above_zero")].observed == 1.0


def _without(df, key):
    return sorted(map(tuple, df.drop(key).collect()), key=str)


def test_fact_plan_broadcasts_lookups_and_prunes_registry(spark, sf001):
    s = LostPropertySources(spark, sf001)
    plan = s.loss_fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    reg_plan = s.stations._jdf.queryExecution().executedPlan().toString()
    assert "wgs_84" not in reg_plan and "geometry" not in reg_plan


def test_registry_filter_reaches_scan(spark, sf001):
    s = LostPropertySources(spark, sf001)
    q = s.raw_loss.where(F.col("code_uic") == "0011637307").select("date")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(code_uic), EqualTo(code_uic,0011637307)]" in plan
