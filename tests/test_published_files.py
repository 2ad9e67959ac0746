"""Reading reports from text files as they are published; all records are made up."""

import csv
import io

from pyspark.sql import functions as F

from quaystar.plans.lost_property import typed_found_reports
from quaystar.plans.tables import published_reports_load
from quaystar.sources.exports import published_reports, read_loss_export

HEADER = ["Date", "Gare", "Code UIC", "Nature d'objets", "Type d'objets", "Type d'enregistrement"]
NAMES = ['Gare "du" Nord; hall\nsous-sol', " Alpha\\ ", "", "l'Est\r\nquai", " ", "plain"]
RECORDS = [["2020-01-01T10:00:00+01:00", name, "0087", "Sac", "Sacs", "Perte déclarée"] for name in NAMES]


def text(records, **style):
    out = io.StringIO(newline="")
    csv.writer(out, delimiter=";", **style).writerows([HEADER, *records])
    return out.getvalue()


def test_every_field_stays_as_typed(spark):
    styles = {"lf": dict(lineterminator="\n"), "crlf": dict(lineterminator="\r\n"), "quoted": dict(lineterminator="\n", quoting=csv.QUOTE_ALL)}
    files = [(name, "loss_reports", text(RECORDS, **style)) for name, style in styles.items()]
    files += [("mark", "loss_reports", "\ufeff" + text(RECORDS).rstrip()), ("none", "loss_reports", text([])), ("empty", "loss_reports", "")]
    turned = "Gare;Date et heure de restitution;Date\nAlpha;2020-01-02T10:00:00+01:00;never\n;;\n"
    files += [("turned", "found_reports", turned), ("other", "station_registry", "[]")]
    table = spark.createDataFrame(files, "file_name string, source string, content string")
    rows = typed_found_reports(published_reports(table), "file_name", "source").collect()
    for name in (*styles, "mark"):
        read = [(r.station_name, r.station_id, r.property_nature) for r in rows if r.file_name == name]
        assert read == [(n or "NOT_A_STATION", "0087", "Sac") for n in NAMES]
    found = [r for r in rows if r.file_name == "turned"]
    assert [(r.station_name, r.station_id, r.date_and_time, r.recovery_date is None) for r in found] == [
        ("Alpha", "NOT_A_STATION", None, False), ("NOT_A_STATION", "NOT_A_STATION", None, True)
    ]
    assert {r.file_name for r in rows} == {*styles, "mark", "turned"}


def test_all_published_records_are_loaded(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/export_files.parquet").where("source like '%_reports'").collect()
    expected = {f.file_name: len(list(csv.reader(io.StringIO(f.content.removeprefix("\ufeff"), newline=""), delimiter=";"))) - 1 for f in files}
    counts = published_reports_load(spark, sf0001).groupBy("file_name").agg(F.count(F.lit(1)))
    assert dict(map(tuple, counts.collect())) == {name: n for name, n in expected.items() if n}


def test_delimited_reader_keeps_line_breaks_in_quotes(spark, scratch):
    with open(f"{scratch}/losses.csv", "w", newline="") as out:
        out.write(text(RECORDS[:2], lineterminator="\n"))
    assert [r.gare for r in read_loss_export(spark, f"{scratch}/losses.csv").collect()] == NAMES[:2]
