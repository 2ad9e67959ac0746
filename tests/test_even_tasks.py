"""Grouping of nearly unique rows, dealt out first so that a task's memory does not follow the size of input splits."""

import pytest
from pyspark.sql import functions as F

from quaystar.operators import quality
from quaystar.operators.aggregates import distinct_rows
from quaystar.plans import lost_property as lp
from quaystar.plans.stations import leads_for_train_losses

REPORT = "date string, date_restitution string, gare string, code_uic string, nature_objets string, type_objets string, type_enregistrement string"


@pytest.fixture()
def reports(spark):
    rows = [("2021-05-03T10:00:00+02:00", None, "Alpha", "0001", "Sac", "Bagages", "x")] * 3 + [(None,) * 7] * 2
    return spark.createDataFrame(rows, REPORT)


def _dealt_before_grouping(df) -> bool:
    """Whether rows are dealt out before any task groups those it reads."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    dealt, _, read = plan.rpartition("REPARTITION_BY_NUM")
    return bool(dealt) and "Aggregate" not in read


def test_distinct_instants(spark, reports):
    times = lp.time_dimension(reports, reports)
    assert _dealt_before_grouping(times)
    assert sorted(r.date_and_time is None for r in times.collect()) == [False, True]


def test_distinct_rows_with_a_frequent_value(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 5 == 0, F.col("id")).alias("n"))
    assert sorted((r.n for r in distinct_rows(df).collect()), key=lambda n: (n is not None, n)) == [None, *range(0, 5000, 5)]


def test_unique_key(spark, reports):
    out = quality.check_report(reports, "reports", [quality.non_empty(), quality.unique_key("date")])
    assert _dealt_before_grouping(out)
    assert [tuple(r) for r in out.collect()] == [("reports", "non_empty", 5.0, True), ("reports", "unique_key", 3.0, False)]


def test_leads_are_counted_where_items_of_a_kind_are_together(spark, reports):
    stations = spark.createDataFrame([("0001", "Alpha")], "station_id string, station_name string")
    lost = reports.withColumns({"code_uic": F.lit(None).cast("string"), "gare": F.lit(None).cast("string")})
    out = leads_for_train_losses(lp.typed_loss_reports(lost), lp.typed_found_reports(reports), stations)
    assert out._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 1
    assert [(r.station_id, r.found_items, r.losses) for r in out.collect()] == [("0001", 1, 3)]
