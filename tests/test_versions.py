"""Versioned tables: refreshes that switch all tables at once, updates that keep ids, and merged files."""

import os

import pytest
from quaystar.operators.transforms import add_dense_key
from quaystar.plans import lost_property as lp
from tests.bruteforce import rows_of
from tests.edge_sources import  write_sources

TABLES = {"stations": "station_id", "time": "date_and_time", "loss_declaration": "declaration_id", "declared_and_found": "found_id"}


def batch(spark, scratch, name, **rows):
    os.makedirs(f"{scratch}/{name}", exist_ok=True)
    return lp.LostPropertySources(spark, write_sources(spark, f"{scratch}/{name}", **rows))


def contents(sources):
    """Rows of all four tables as one build gives them, ids left out."""
    built = {"stations": sources.stations, "time": sources.time, "loss_declaration": sources.loss_fact, "declared_and_found": sources.found_fact}
    return {t: rows_of(df.drop("declaration_id", "found_id").collect()) for t, df in built.items()}


def test_dense_keys_have_no_gaps(spark):
    rows, following = add_dense_key(spark.range(1000).repartition(7).where("id % 3 = 0"), "key", 50)
    assert following == 384 and sorted(r.key for r in rows.collect()) == list(range(50, 384))
    assert add_dense_key(spark.range(0), "key", 9)[1] == 9
