"""Station tables against pandas over the same facts, and small cases made up for the calendar."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quaystar.plans import stations as tables
from tests import bruteforce
from tests.edge_sources import KIND, write_sources

KINDS = ["property_type", "property_nature"]


def real(folder):
    frame = bruteforce.stations(folder)
    return frame[frame.station_id != bruteforce.DEFAULT]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_dashboard_matches_pandas(spark, folder):
    loss, found = bruteforce.loss_fact(folder), bruteforce.found_fact(folder)
    for fact in (loss, found):
        fact["month"] = pd.to_datetime(bruteforce.local(fact.date_and_time).dt.strftime("%Y-%m-01"))
    found["back"] = found.recovery_date.notna()
    months = sorted(set(loss.month.dropna()) | set(found.month.dropna()))
    lost, items = loss.groupby(["station_id", "month"]).size(), found.groupby(["station_id", "month"]).back.agg(["size", "sum"])
    expected = {}
    for station in real(folder).station_id:
        of = lambda month: int(lost.get((station, month), 0))
        for month in months:
            size, back = items.loc[(station, month)] if (station, month) in items.index else (0, 0)
            year = sum(of(month - pd.DateOffset(months=k)) for k in range(12))
            before = of(month - pd.DateOffset(months=12))
            change = 100 * (of(month) - before) / before if before else None
            expected[station, month.date()] = (of(month), int(size), int(back), year, change)
    rows = tables.station_monthly_dashboard(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        *counts, change = expected[r.station_id, r.month]
        assert [r.losses, r.found_items, r.recovered, r.losses_12_months] == counts
        assert r.losses_change_pct == (change if change is None else pytest.approx(change))


def test_dashboard_counts_missing_months_as_empty(spark, scratch):
    loss = lambda day: (f"{day}T10:00:00+01:00", "Alpha", "0000000001", "Sac", KIND, "Perte déclarée")
    days = ["2019-01-05", "2020-01-05", "2020-01-06", "2020-12-31", "2021-01-01"]
    write_sources(spark, scratch, losses=[loss(d) for d in days], found=[])
    rows = {(r.station_id, r.month): r for r in tables.station_monthly_dashboard(spark, scratch).collect()}
    assert len(rows) == 3 * 4
    of = lambda year, month: rows["0000000001", dt.date(year, month, 1)]
    assert [of(*m).losses_12_months for m in ((2019, 1), (2020, 1), (2020, 12), (2021, 1))] == [1, 2, 3, 2]
    assert [of(*m).losses_change_pct for m in ((2019, 1), (2020, 1), (2020, 12), (2021, 1))] == [None, 100.0, None, -50.0]
    assert rows["0000000003", dt.date(2020, 1, 1)].losses == 0


def test_guidance_matches_pandas(spark, folder):
    stations = real(folder)
    fact = bruteforce.found_fact(folder).drop(columns="station_county_code")
    fact = fact[fact.station_id != bruteforce.DEFAULT].merge(stations[["station_id", "station_category"]], on="station_id")
    fact["station_category"] = fact.station_category.fillna("none")
    groups = {name: dict(list(fact.groupby([*keys, *KINDS]))) for name, keys in
              (("station", ["station_id"]), ("category", ["station_category"]), ("network", []))}
    rows = tables.recovery_guidance(spark, folder).collect()
    kinds = {tuple(k) for k in fact[KINDS].itertuples(index=False)}
    assert len(rows) == len(kinds) * len(stations)
    category = dict(zip(stations.station_id, stations.station_category.fillna("none")))
    for r in rows[:: max(1, len(rows) // 500)]:
        kind = (r.property_type, r.property_nature)
        choices = [("station", (r.station_id, *kind)), ("category", (category[r.station_id], *kind)), ("network", kind)]
        basis, group = next((n, groups[n].get(k)) for n, k in choices if n == "network" or len(groups[n].get(k, ())) >= 30)
        assert (r.basis, r.found_items, r.recovered) == (basis, len(group), group.recovery_date.notna().sum())
        median = group.delay_before_recovery.median()
        assert r.median_delay_hours == (None if np.isnan(median) else pytest.approx(median))
        assert r.recovery_rate_pct == pytest.approx(100 * r.recovered / r.found_items)


def test_leads_match_pandas(spark, folder):
    typed = lambda name: bruteforce.read(folder, name).assign(time=lambda t: bruteforce.parse(t.date)).dropna(subset="time")
    losses, items = typed("loss_reports"), typed("found_reports")
    losses = losses[losses.code_uic.isna()]
    for frame in (losses, items):
        frame["day"] = bruteforce.local(frame.time).dt.date
    columns = ["type_objets", "nature_objets"]
    items = items.drop_duplicates(["time", "code_uic", *columns])
    items = items[items.code_uic.isin(real(folder).station_id)]
    by_kind = dict(list(items.groupby(columns)))
    expected = set()
    for (day, *kind), group in losses.groupby(["day", *columns]):
        near = by_kind.get(tuple(kind))
        if near is not None:
            near = near[(near.day >= day) & (near.day <= day + dt.timedelta(days=6))].groupby("code_uic").size()
            ranked = sorted(near.items(), key=lambda item: (-item[1], item[0]))[:5]
            expected |= {(day, *kind, i + 1, station, n, len(group)) for i, (station, n) in enumerate(ranked)}
    rows = tables.train_loss_station_leads(spark, folder).drop("station_name").collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_weather_effect_matches_pandas(spark, folder):
    days = bruteforce.temperatures(folder).dropna(subset="avg_temperature")
    days = days.groupby(["county_code", "tdate"]).avg_temperature.apply(lambda t: t.astype(float).mean()).rename("t").reset_index()
    raw = bruteforce.read(folder, "loss_reports").assign(time=lambda t: bruteforce.parse(t.date)).dropna(subset="time")
    raw["station_id"], raw["tdate"] = raw.code_uic.fillna(bruteforce.DEFAULT), bruteforce.local(raw.time).dt.date
    lost = raw.merge(bruteforce.stations(folder)[["station_id", "station_county_code"]], on="station_id")
    lost = lost.merge(days, left_on=["station_county_code", "tdate"], right_on=["county_code", "tdate"])
    spread = days.t - days.groupby("county_code").t.transform("mean")
    expected = {}
    for kind, group in lost.groupby(["type_objets", "nature_objets"]):
        counts = days.merge(group.groupby(["county_code", "tdate"]).size().rename("n").reset_index(), how="left").fillna({"n": 0})
        c = counts.n - counts.groupby("county_code").n.transform("mean")
        expected[kind] = (len(group), len(group) / len(days), (c * spread).sum() / (spread**2).sum())
    rows = tables.weather_effect_on_losses(spark, folder).collect()
    assert len(rows) == len(expected)
    for kind, nature, *values in rows:
        assert values == pytest.approx(list(expected[kind, nature]))
