"""Profiles, validation and type inference against pandas; file sources and sinks round trips."""

import os

import pandas as pd
import pytest
from pyspark.sql.types import StringType, StructField, StructType

from quaystar.plans import exported_types, profiles
from quaystar.sources import files
from tests import bruteforce as bf


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_row_counts_and_duplicates(spark, sf001):
    counts = dict(_rows(profiles.profile_row_counts(spark, sf001)))
    dups = dict(_rows(profiles.profile_duplicate_rows(spark, sf001)))
    for name in ("loss_reports", "found_reports", "county_temperatures"):
        raw = bf.read(sf001, name)
        assert counts[name] == len(raw)
        assert dups[name] == len(raw) - len(raw.drop_duplicates())


def test_duplicate_keys(spark, sf001):
    got = {r.source: r.surplus_rows for r in profiles.profile_duplicate_keys(spark, sf001).collect()}
    loss = bf.read(sf001, "loss_reports")
    assert got["loss_reports"] == len(loss) - len(loss[["date", "code_uic", "nature_objets"]].drop_duplicates())
    temps = bf.read(sf001, "county_temperatures")
    assert got["county_temperatures"] == len(temps) - len(temps[["date", "code_insee_departement"]].drop_duplicates())


def test_null_counts(spark, sf001):
    got = {(r.source, r.column_name): r.null_count for r in profiles.profile_null_counts(spark, sf001).collect()}
    loss = bf.read(sf001, "loss_reports")
    for c in loss.columns:
        assert got[("loss_reports", c)] == int(loss[c].isna().sum())
    temps = bf.read(sf001, "county_temperatures")
    assert got[("county_temperatures", "tmax_c")] == int(temps["tmax_c"].isna().sum())
    assert ("station_registry", "fields.uic_code") in got and ("station_registry", "geometry") in got
    assert ("station_registry", "fields") not in got


def test_validation_and_date_range(spark, sf001):
    rep = {(r.source, r.column_name): r for r in profiles.source_validation_report(spark, sf001).collect()}
    loss = bf.read(sf001, "loss_reports")
    parsed = bf.parse(loss.date)
    assert rep[("loss_reports", "date")].invalid_count == int((loss.date.notna() & parsed.isna()).sum())
    assert rep[("loss_reports", "date")].required is True
    assert rep[("loss_reports", "gare")].invalid_count == 0
    rng = {(r.source, r.column_name): r for r in profiles.profile_date_range(spark, sf001).collect()}
    days = loss.date[parsed.notna()].str[:10]
    assert str(rng[("loss_reports", "date")].earliest) == days.min()
    assert str(rng[("loss_reports", "date")].latest) == days.max()


def test_type_inference_pins_codes(spark, sf001):
    got = {(r.source, r.column_name): r for r in exported_types.raw_text_type_inference(spark, sf001).collect()}
    code = got[("loss_reports", "Code UIC")]
    assert code.pinned and code.final_type == "string"
    assert got[("county_temperatures", "TMin (°C)")].final_type == "double"
    assert got[("county_temperatures", "Date")].final_type == "date"
    assert got[("loss_reports", "Nature d'objets")].final_type == "string"


def test_delimited_scan_and_inference(spark, scratch):
    # Made-up export rows for the test, with a leading-zero code and an accented kind.
    path = os.path.join(scratch, "reports.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Date;Code UIC;Type d'objets;Nombre\n")
        f.write("2020-03-29T01:30:00+01:00;0087654321;Sacs: valises, vêtements;3\n")
        f.write("bad date;;Clés;4\n")
    schema = files.infer_delimited_schema(spark, path, pinned_text=["Code UIC"])
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types["Code UIC"] == "string" and types["Nombre"] == "int"
    declared = StructType([StructField(n, StringType()) for n in ["Date", "Code UIC", "Type d'objets", "Nombre"]])
    df = files.read_delimited(
        spark, path, declared, rename={"Code UIC": "station_id"}, fill={"station_id": "NOT_A_STATION", "missing": 1}
    )
    rows = df.collect()
    assert [r.station_id for r in rows] == ["0087654321", "NOT_A_STATION"]
    assert rows[0]["Type d'objets"] == "Sacs: valises, vêtements"


def test_nested_json_scan(spark, scratch):
    # A made-up registry record spread over several lines, as an array.
    path = os.path.join(scratch, "registry.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('[\n {"recordid": "r1", "fields": {"uic_code": "0000000001", "gare_nbpltf": 2}},\n')
        f.write(' {"recordid": "r2", "fields": {"uic_code": "0000000002"}}\n]\n')
    df = files.read_nested_json(spark, path, multi_line=True)
    assert sorted(r.fields.uic_code for r in df.collect()) == ["0000000001", "0000000002"]


def test_partitioned_write_keeps_text_partition_values(spark, scratch):
    schema = StructType([StructField("v", StringType()), StructField("station_id", StringType()), StructField("kind", StringType())])
    # Made-up partition values with leading zeros, ':', ',' and accents.
    rows = [("a", "0087", "Sacs: valises, vêtements"), ("b", "0087", "Clés, badges"), ("c", "NOT_A_STATION", "Clés, badges")]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "t")
    files.write_table(df, path, ("station_id", "kind"))
    back = files.read_table(spark, path, schema)
    assert back.columns == ["v", "station_id", "kind"]
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_pandas_and_spark_agree_on_repeated_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    dups = dict(_rows(profiles.profile_duplicate_rows(spark, folder)))
    found = pd.read_parquet(os.path.join(folder, "found_reports.parquet"))
    assert dups["found_reports"] == len(found) - len(found.drop_duplicates())


def test_temperature_repair_reports_its_count(spark, sf001):
    from quaystar.plans.lost_property import LostPropertySources, repaired_temperatures_reported

    raw = LostPropertySources(spark, sf001).raw_temperatures
    repaired, count = repaired_temperatures_reported(raw)
    rows = repaired.collect()
    temps = bf.read(sf001, "county_temperatures")
    assert count == int((temps.tmin_c > temps.tmax_c).sum())
    assert all(r.max_temperature is None or r.min_temperature is None or r.max_temperature >= r.min_temperature for r in rows)
    again, again_count = repaired_temperatures_reported(
        repaired.selectExpr("date", "county_code as code_insee_departement", "county_name as departement",
                            "min_temperature as tmin_c", "max_temperature as tmax_c", "avg_temperature as tmoy_c")
    )
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert again_count == 0
