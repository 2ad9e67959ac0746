"""Each query with a DuckDB statement gives the same rows as that statement over the raw tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from quaystar.plans import analytics, duckdb_sql, profiles, tables

QUERIES = {**{n: getattr(analytics, n) for n in duckdb_sql.BY_QUERY if hasattr(analytics, n)},
           "profile_row_counts": profiles.profile_row_counts,
           "profile_duplicate_keys": profiles.profile_duplicate_keys,
           "profile_null_counts": profiles.profile_null_counts,
           "profile_duplicate_rows": profiles.profile_duplicate_rows,
           "profile_date_range": profiles.profile_date_range,
           "source_validation_report": profiles.source_validation_report,
           "temperature_range_repair": tables.temperature_range_repair,
           "station_registry_flatten": tables.station_registry_flatten,
           "stations_dimension": tables.stations_dimension}
ORDERED = {"top_stations_by_losses", "top_years_by_losses", "top_stations_by_found_items",
           "top_property_natures_by_losses", "recovery_rate_by_station"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for name in ("station_registry", "loss_reports", "found_reports", "county_temperatures"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield c
    c.close()


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, 9))
        elif isinstance(v, dt.datetime):
            out.append(v.date())
        elif isinstance(v, list):
            out.append(tuple(v))
        else:
            out.append(v)
    return tuple(out)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_query_matches_duckdb(spark, folder, con, name):
    expected = [_norm(r) for r in con.execute(duckdb_sql.BY_QUERY[name]).fetchall()]
    got = [_norm(tuple(r)) for r in QUERIES[name](spark, folder).collect()]
    if name not in ORDERED:
        expected, got = sorted(expected, key=_key), sorted(got, key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (name, g, e)
            else:
                assert a == b, (name, g, e)
