"""Analytical queries against plain pandas versions computed from the same raw files."""

import math
import os

import pandas as pd
import pytest

from quaystar.plans import analytics
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def loss(sf001):
    return bf.loss_fact(sf001)


@pytest.fixture(scope="module")
def found(sf001):
    return bf.found_fact(sf001)


@pytest.fixture(scope="module")
def stations(sf001):
    return bf.stations(sf001)


def _spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b):
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(sorted(a, key=str), sorted(b, key=str)):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def test_top_stations_by_losses(spark, sf001, loss, stations):
    named = loss[loss.station_id != bf.DEFAULT].merge(stations[["station_id", "station_name"]], on="station_id")
    counts = named.groupby("station_name").size().reset_index(name="count")
    expected = counts.sort_values(["count", "station_name"], ascending=[False, True]).head(10)
    got = _spark_rows(analytics.top_stations_by_losses(spark, sf001))
    assert got == list(expected.itertuples(index=False, name=None))


def test_top_years_by_losses(spark, sf001, loss):
    years = bf.local(loss.date_and_time).dt.year.astype("Int64")
    counts = years.value_counts(dropna=False).reset_index()
    counts.columns = ["year", "count"]
    counts = counts.sort_values(["count", "year"], ascending=[False, True], na_position="last").head(10)
    got = _spark_rows(analytics.top_years_by_losses(spark, sf001))
    exp = [(None if pd.isna(y) else int(y), int(c)) for y, c in counts.itertuples(index=False)]
    assert got == exp


def test_recovery_rate_by_station_order_and_values(spark, sf001, found, stations):
    named = found[found.station_id != bf.DEFAULT].merge(stations[["station_id", "station_name"]], on="station_id")
    g = named.groupby("station_name").agg(n=("station_id", "size"), r=("recovery_date", "count")).reset_index()
    g = g[g.r > 0]
    g["rate"] = 100.0 * g.r / g.n
    g = g.sort_values(["rate", "station_name"], ascending=[False, True])
    got = _spark_rows(analytics.recovery_rate_by_station(spark, sf001))
    assert [n for n, _ in got] == list(g.station_name)
    _close(got, list(zip(g.station_name, g.rate)))


def test_losses_by_property_type_shares(spark, sf001, loss):
    got = _spark_rows(analytics.losses_by_property_type(spark, sf001))
    counts = loss.groupby("property_type").size()
    exp = [(k, int(v), 100.0 * v / len(loss)) for k, v in counts.items()]
    _close(got, exp)
    assert math.isclose(sum(r[2] for r in got), 100.0)


def test_losses_by_weekday_and_hour(spark, sf001, loss):
    t = bf.local(loss.date_and_time)
    frame = pd.DataFrame({"w": t.dt.strftime("%a"), "h": t.dt.hour.astype("Int64")})
    exp = frame.groupby(["w", "h"], dropna=False).size()
    exp_rows = [(None if pd.isna(w) else w, None if pd.isna(h) else int(h), int(c)) for (w, h), c in exp.items()]
    got = _spark_rows(analytics.losses_by_weekday_and_hour(spark, sf001))
    assert sorted(got, key=str) == sorted(exp_rows, key=str)


def test_daily_loss_and_found_counts(spark, sf001, loss, found):
    ld = bf.local(loss.date_and_time.dropna()).dt.date.value_counts()
    fd = bf.local(found.date_and_time.dropna()).dt.date.value_counts()
    days = set(ld.index) | set(fd.index)
    exp = [(d, int(ld.get(d, 0)), int(fd.get(d, 0))) for d in days]
    got = _spark_rows(analytics.daily_loss_and_found_counts(spark, sf001))
    assert sorted(got) == sorted(exp)


def test_losses_by_station_category(spark, sf001, loss, stations):
    m = loss.merge(stations[["station_id", "station_category"]], on="station_id", how="left")
    g = m.groupby("station_category", dropna=False).agg(n=("station_id", "size"), s=("station_id", "nunique"))
    exp = [(None if pd.isna(k) else k, int(r.n), int(r.s)) for k, r in g.iterrows()]
    got = _spark_rows(analytics.losses_by_station_category(spark, sf001))
    assert sorted(got, key=str) == sorted(exp, key=str)


def test_losses_by_temperature_band(spark, sf001, loss):
    band = loss.avg_temperature.map(lambda v: None if pd.isna(v) else math.floor(v))
    exp = band.value_counts(dropna=False)
    exp_rows = [(None if pd.isna(k) else int(k), int(v)) for k, v in exp.items()]
    got = _spark_rows(analytics.losses_by_temperature_band(spark, sf001))
    assert sorted(got, key=str) == sorted(exp_rows, key=str)


def test_recovery_delay_by_property_type(spark, sf001, found):
    f = found.dropna(subset=["delay_before_recovery"])
    g = f.groupby("property_type").delay_before_recovery.agg(["size", "min", "max"])
    exp = [(k, int(r["size"]), float(r["min"]), float(r["max"])) for k, r in g.iterrows()]
    _close(_spark_rows(analytics.recovery_delay_by_property_type(spark, sf001)), exp)
    assert (f.delay_before_recovery >= 0).all()


def test_orphan_station_codes(spark, sf001):
    codes = set(bf.stations(sf001).station_id)
    rows = []
    for source in ("loss_reports", "found_reports"):
        raw = bf.read(sf001, source)
        orphans = raw[raw.code_uic.notna() & ~raw.code_uic.isin(codes)]
        rows += [(source, c, int(n)) for c, n in orphans.code_uic.value_counts().items()]
    assert sorted(_spark_rows(analytics.orphan_station_codes(spark, sf001))) == sorted(rows)


def test_fact_rows_equal_inputs_minus_orphans(spark, sf001, loss, found):
    s = analytics.LostPropertySources(spark, sf001)
    assert s.loss_fact.count() == len(loss)
    assert s.found_fact.count() == len(found)
    assert s.found_fact.where("delay_before_recovery < 0").count() == 0


def test_approx_queries_within_bounds(spark, sf001, loss, found):
    natures = {r[0]: r for r in _spark_rows(analytics.approx_distinct_natures_per_station(spark, sf001))}
    exact = loss.groupby("station_id").agg(n=("property_nature", "size"), d=("property_nature", "nunique"))
    assert set(natures) == set(exact.index)
    for sid, r in exact.iterrows():
        assert natures[sid][1] == r.n
        assert abs(natures[sid][2] - r.d) <= max(1, 0.05 * r.d)

    real = loss[loss.station_id != bf.DEFAULT]
    n = len(real)
    counts = real.station_id.value_counts()
    hh = dict(_spark_rows(analytics.approx_heavy_hitter_stations(spark, sf001)))
    assert set(counts[counts >= 0.01 * n].index) <= set(hh)
    for sid, est in hh.items():
        assert counts[sid] >= 0.009 * n and abs(est - counts[sid]) <= 0.001 * n

    delays = found.dropna(subset=["delay_before_recovery"])
    for ptype, rec, p50, p90, p99 in _spark_rows(analytics.approx_recovery_delay_quantiles(spark, sf001)):
        vals = sorted(delays[delays.property_type == ptype].delay_before_recovery)
        assert rec == len(vals)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo = min(max(math.floor((q - 0.01) * rec), 1), rec)
            hi = min(max(math.ceil((q + 0.01) * rec), 1), rec)
            assert vals[lo - 1] <= v <= vals[hi - 1]


def test_station_name_collisions(spark, sf001, stations):
    real = stations[stations.station_id != bf.DEFAULT]
    g = real.groupby("station_name").station_id.apply(lambda s: sorted(set(s)))
    exp = [(k, len(v), v) for k, v in g.items() if len(v) >= 2]
    got = [(a, b, list(c)) for a, b, c in _spark_rows(analytics.station_name_collisions(spark, sf001))]
    assert sorted(got) == sorted(exp)


def test_found_items_needing_repair(spark, sf001):
    raw = bf.read(sf001, "found_reports")
    d, r = bf.parse(raw.date), bf.parse(raw.date_restitution)
    expected = int((r < d).sum())
    got = analytics.found_items_needing_repair(spark, sf001)
    assert got.count() == expected
    assert got.where("early_hours <= 0").count() == 0
