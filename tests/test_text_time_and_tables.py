"""Quoted text, local time under any session zone, single-table builds and the written report."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quaystar.functions.timeparse import local_wall_clock
from quaystar.operators.quality import CheckFailed
from quaystar.plans import analytics, report, tables
from quaystar.sources.files import read_delimited


def test_quotes_separators_and_backslashes(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text('a;b\n"Gare ""Nord""; quai";x \n"c:\\";y\n', "utf-8")
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    got = [tuple(r) for r in read_delimited(spark, str(path), schema).collect()]
    assert got == [('Gare "Nord"; quai', "x "), ("c:\\", "y")]


@pytest.mark.parametrize("session", ["UTC", "America/New_York", "Europe/Paris"])
def test_local_hours_around_clock_changes(spark, session):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session)
    try:
        hours = (
            spark.createDataFrame([(1636263000,), (1636266600,), (1635640200,), (1635643800,)], "s long")
            .select(F.hour(local_wall_clock(F.timestamp_seconds("s"))).alias("hour"))
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.hour for r in hours] == [6, 7, 2, 2]


def test_no_losses_fail_the_loss_fact(spark, sf0001, tmp_path):
    for name in ("station_registry", "found_reports", "county_temperatures"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    spark.read.parquet(f"{sf0001}/loss_reports.parquet").limit(0).write.parquet(f"{tmp_path}/loss_reports.parquet")
    with pytest.raises(CheckFailed):
        tables.loss_declaration_fact(spark, str(tmp_path))


def test_report_equals_the_single_queries(spark, sf0001):
    lines = report.written_star_schema_report(spark, sf0001).collect()
    section = lambda name: [(r.label, r.value) for r in sorted(lines, key=lambda r: r.position) if r.section == name]
    assert [label for label, _ in section("row_counts")] == ["stations", "time", "loss_declaration", "declared_and_found"]
    assert section("top_stations") == [(r[0], float(r[1])) for r in analytics.top_stations_by_losses(spark, sf0001).collect()]
    assert sorted(section("recovery_rates")) == sorted(map(tuple, analytics.recovery_rate_by_station(spark, sf0001).collect()))
