"""Graph search against brute force; all vectors are made up."""

import numpy as np

from quaystar.llm.neighbour_graph import nearest_vectors

SCHEMA = "id long, vector array<float>, distance string, near int"


def nearest(vectors, query, k):
    return sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:k]


def test_search_finds_nearly_all_neighbours(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16)) * 4
    vectors = {i: (centres[i % 12] + draw.normal(size=16)).astype(np.float32).astype(float) for i in range(3000)}
    vectors |= {i: vectors[0] for i in range(5000, 5600)}  # one vector many times over
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [1.0] * 15 + [None]), (9003, [float("nan")] * 16), (9004, [1.0] * 3), (None, [1.0] * 16)]
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v], "clash", 1) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame([*rows, rows[7]], SCHEMA)
    found = {}
    for r in nearest_vectors(table, table.where("id % 100 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    queries = [i for i in vectors if i % 100 == 0]
    assert set(found) == set(queries) and all(len(f) == 10 for f in found.values())
    hits = 0
    for query in queries:
        assert np.allclose([s for s, _ in found[query]], [np.sqrt(((vectors[i] - vectors[query]) ** 2).sum()) for _, i in found[query]])
        hits += len({i for _, i in found[query]} & {i for _, i in nearest(vectors, query, 10)})
    assert hits >= 0.95 * 10 * len(queries)
    assert [i for _, i in found[5000]] == [0, *range(5001, 5010)]


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i), 1.0], "", 1) for i in range(4)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [(r.vec_id, r.score) for r in nearest_vectors(table, table.where("id = 1")).orderBy("rank").collect()] == [(0, 1.0), (2, 1.0), (3, 2.0)]
    assert nearest_vectors(table.where("id = 1"), table).collect() == []
    assert nearest_vectors(table.limit(0), table).collect() == []
