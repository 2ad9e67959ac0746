"""Approximate nearest neighbours by a neighbour graph that improves itself (NN-descent).

Every vector keeps links to the nearest others found so far. A neighbour of a neighbour
is likely to be near too, so each round joins the links of every vector, in both
directions, with one another and keeps what is nearer; rounds go on until few links
change. Queries then walk the graph greedily, all at once, from near vectors to nearer ones.

* Links start inside blocks: one deal of the vectors into blocks is random, the other puts those
  with the same nearest pivots (a bounded random sample) together, which saves rounds. The random
  one ties the regions together.
* Graph and walk use vectors of one byte per component, with a scale per vector. The
  nearest that a walk found are then measured again on the original vectors.
* Equal vectors are one node with its smallest ids, so no group of copies grows large.
* A vector with very many links is joined in blocks of ``BLOCK_LINKS``, none left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quaystar.workspace import stored

LINKS = 24
BEAM = 192
PIVOTS = 256
BLOCK_VECTORS = 512
BLOCK_LINKS = 64
#: Rounds end when at most this share of all links was new in the last one.
SETTLED = 0.02


def _nearest_rows(rows: DataFrame, group: str, n: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy("distance", "near")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).drop("rank")


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """``id``, ``vector`` and ``ids`` of each distinct vector; ``ids`` are the smallest ``copies`` of those that carry it.

    ``vectors`` has ``id`` and ``vector``. Left out are NULL ids and vectors, vectors that are zero or hold NULL
    or non-finite components, and those of another length than most.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    sound = vectors.where(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    lengths = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    length = next((row.length for row in lengths.collect()), 0)
    by_id = Window.partitionBy("vector").orderBy("id")
    first = sound.where(F.size("vector") == length).distinct().withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= copies)
    nodes = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return nodes.select(F.col("ids")[0].alias("id"), "vector", "ids")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _codes(vectors: np.ndarray) -> list[bytes]:
    """One byte per component, after the scale of the vector as four bytes."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    parts = np.round(vectors / scale).astype(np.int8).view(np.uint8)
    return [row.tobytes() for row in np.hstack([scale.astype("<f4").view(np.uint8), parts])]


def _decoded(codes: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8) * raw[:, :4].copy().view("<f4")


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``one`` to all of ``other``."""
    squares = (one**2).sum(1)[:, None] + (other**2).sum(1) - 2 * one @ other.T
    return np.sqrt(np.maximum(squares, 0))


def _runs(keys: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of equal ``keys``, cut after ``longest`` rows."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        for at in range(start, end, longest):
            yield at, min(end, at + longest)


@F.arrow_udf(DoubleType())
def _code_distance(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array(np.sqrt(((_decoded(one) - _decoded(other)).astype(np.float64) ** 2).sum(1)))


def _sample(nodes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``PIVOTS`` nodes, drawn by a hash of their ids."""
    rows = nodes.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("id", "vector").toArrow().combine_chunks()
    return rows.column(0).to_numpy(), _matrix(rows.column(1).combine_chunks()) if rows.num_rows else np.empty((0, 0))


def _coded(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``id``, ``code`` and ``region``: the four nearest pivots in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1))
                regions = np.argsort(_distances(vectors, pivots), axis=1, kind="stable")[:, :4].astype(np.int32)
                columns = [batch.column(0), pa.array(_codes(vectors)), pa.array(regions.tolist(), pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "code", "region"])

    return nodes.select("id", "vector").mapInArrow(run, "id long, code binary, region array<int>")


def _linked_in_blocks(dealt: DataFrame, links: int) -> DataFrame:
    """The nearest vectors inside runs of rows of one ``block``: ``id``, ``near``, ``distance``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _runs(batch.column(2).to_numpy(), 2 * BLOCK_VECTORS):
                ids = batch.column(0)[start:end].to_numpy()
                vectors = _decoded(batch.column(1)[start:end])
                apart = _distances(vectors, vectors)
                np.fill_diagonal(apart, np.inf)
                nearest = np.argsort(apart, axis=1, kind="stable")[:, : min(links, len(ids) - 1)]
                columns = [np.repeat(ids, nearest.shape[1]), ids[nearest].ravel(), np.take_along_axis(apart, nearest, 1).ravel().astype(float)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "near", "distance"])

    return dealt.select("id", "code", "block").mapInArrow(run, "id long, near long, distance double")


def _first_links(coded: DataFrame, links: int) -> DataFrame:
    """Links to start from, out of random blocks and of blocks of neighbouring regions."""
    blocks = 1 + coded.count() // BLOCK_VECTORS
    random = coded.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition("block").sortWithinPartitions("block")
    regions = coded.withColumn("block", F.lit(0).cast("long")).repartitionByRange("region", "id").sortWithinPartitions("region", "id")
    found = _linked_in_blocks(random, links).unionByName(_linked_in_blocks(regions, links))
    return _nearest_rows(found.distinct(), "id", links)


def _offers(around: DataFrame) -> DataFrame:
    """Nearer neighbours found among the vectors linked with the same ``middle``."""

    def compared(ids: np.ndarray, new: np.ndarray, worst: np.ndarray, codes: pa.Array) -> tuple:
        vectors = _decoded(codes)
        apart = _distances(vectors, vectors)
        nearer = (apart < worst[:, None]) & (new[:, None] | new) & (ids[:, None] != ids)
        one, other = np.nonzero(nearer)
        return ids[one], ids[other], apart[one, other].astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            middle, ids, new, worst = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            found = [compared(*(c[start:end] for c in (ids, new, worst, batch.column(4)))) for start, end in _runs(middle, BLOCK_LINKS)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "near", "distance"])

    sorted_links = around.repartition("middle").sortWithinPartitions("middle", F.xxhash64("id"))
    return sorted_links.select("middle", "id", "new", "worst", "code").mapInArrow(run, "id long, near long, distance double")


def _both_ways(graph: DataFrame) -> DataFrame:
    back = {"id": "near", "near": "id"}
    return graph.unionByName(graph.select(*(F.col(back.get(c, c)).alias(c) for c in graph.columns)))


def neighbour_graph(coded: DataFrame, links: int = LINKS) -> DataFrame:
    """``id``, ``near`` and ``distance``: the ``links`` nearest vectors found for each vector of ``coded`` (``id``, ``code``, ``region``)."""
    graph = stored(_first_links(coded, links).withColumn("new", F.lit(True)), "links")
    while True:
        total, new = graph.agg(F.count(F.lit(1)), F.count_if("new")).first()
        if new <= SETTLED * total:
            return graph.drop("new")
        worst = graph.groupBy("id").agg(F.when(F.count(F.lit(1)) >= links, F.max("distance")).otherwise(float("inf")).alias("worst"))
        linked = _both_ways(graph).groupBy(F.col("id").alias("middle"), F.col("near").alias("id")).agg(F.bool_or("new").alias("new"))
        stirred = linked.groupBy("middle").agg(F.bool_or("new").alias("any")).where("any").select("middle")
        members = coded.select("id", "code").join(worst, "id", "left").fillna(float("inf"), "worst")
        offered = _offers(linked.join(stirred, "middle", "left_semi").join(members, "id"))
        known = graph.withColumn("new", F.lit(False)).unionByName(offered.withColumn("new", F.lit(True)))
        merged = known.groupBy("id", "near").agg(F.min("distance").alias("distance"), F.bool_and("new").alias("new"))
        graph = stored(_nearest_rows(merged, "id", links), "links")


def _walk(queries: DataFrame, coded: DataFrame, graph: DataFrame, pivot_ids: np.ndarray, beam: int, links: int) -> DataFrame:
    """``query`` and ``near``: the ``beam`` nearest vectors that a greedy walk from the nearest pivots finds."""
    steps = stored(_nearest_rows(_both_ways(graph).distinct(), "id", 2 * links).select("id", F.col("near").alias("next")), "steps")
    codes = coded.select(F.col("id").alias("near"), F.col("code").alias("near_code"))
    asked = queries.select("query", F.col("code").alias("query_code"))
    pivot = F.element_at(F.lit([int(i) for i in pivot_ids]), F.col("start") + 1)
    reached = queries.select("query", F.explode("region").alias("start")).select("query", pivot.alias("near"))
    found = None
    while True:
        measured = reached.join(codes, "near").join(asked, "query").select(
            "query", "near", _code_distance("near_code", "query_code").alias("distance"), F.lit(True).alias("open")
        )
        every = measured if found is None else found.withColumn("open", F.lit(False)).unionByName(measured)
        found = stored(_nearest_rows(every, "query", beam), "found")
        ahead = found.where("open")
        if ahead.isEmpty():
            return found.select("query", "near")
        reached = ahead.join(steps, F.col("near") == F.col("id")).select("query", F.col("next").alias("near")).distinct()
        reached = reached.join(found.select("query", "near"), ["query", "near"], "left_anti")


def _exact_distance(one: str, other: str) -> Column:
    squares = F.zip_with(one, other, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0)))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, links: int = LINKS, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    ``vectors`` has ``id`` and ``vector``; ``queries`` holds the ids of those to search for, whose
    own rows are no answers. Ties go to the smaller id. A query without usable vector has no
    rows, nor has one that is alone; unusable vectors (see ``distinct_vectors``) are never found.
    Repeated rows count once, also as queries; an empty table gives no rows.
    """
    nodes = stored(distinct_vectors(vectors, k + 1), "vectors")
    pivot_ids, pivots = _sample(nodes)
    if not len(pivot_ids):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coded = stored(_coded(nodes, pivots), "coded-vectors")
    graph = neighbour_graph(coded, max(links, k + 1))
    wanted = vectors.join(queries.select("id").distinct(), "id", "left_semi").distinct()
    asked = wanted.join(nodes.select(F.col("id").alias("node"), "vector"), "vector").select("id", "node", "vector")
    of_queries = coded.join(asked.select(F.col("node").alias("id")).distinct(), "id", "left_semi").withColumnRenamed("id", "query")
    walked = _walk(of_queries, coded, graph, pivot_ids, beam, links)
    near = walked.join(nodes.select(F.col("id").alias("near"), F.col("vector").alias("found"), "ids"), "near")
    answers = (
        asked.join(near, F.col("node") == F.col("query"))
        .select("id", _exact_distance("vector", "found").alias("distance"), F.explode("ids").alias("near"))
        .where("id <> near")
    )
    order = Window.partitionBy("id").orderBy("distance", "near")
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("id").alias("query_id"), "rank", F.col("near").alias("vec_id"), F.col("distance").alias("score"))


def nearest_embeddings(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{sources_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 100 = 0"))
