"""The next document by descending id, with made-up ids in clusters."""

import pytest

from quaystar.llm import neighbours


@pytest.mark.parametrize("range_rows", [3, 4_000])
def test_every_row_gets_the_next_one(spark, monkeypatch, range_rows):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", range_rows)
    ids = [*range(40), 10**15, 10**15 + 1, -5, 7, 7, None, None]
    rows = [(i, None if k % 9 == 0 else f"text {k}", "clash", 1) for k, i in enumerate(ids)]
    table = spark.createDataFrame(rows, "doc_id long, text string, place string, copy int")
    order = sorted(((i, t) for i, t, *_ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    expected = [(*row, order[(k + 1) % len(order)][1]) for k, row in enumerate(order)]
    assert sorted(map(tuple, neighbours.with_next(table).collect()), key=str) == sorted(expected, key=str)


def test_one_and_no_document(spark):
    one = spark.createDataFrame([(3, "a")], "doc_id long, text string")
    assert [tuple(r) for r in neighbours.with_next(one).collect()] == [(3, "a", "a")]
    assert neighbours.with_next(one.limit(0)).collect() == []
