"""Link documents whose sets of word n-grams are alike, by a size-aware join.

Two sets link when their Jaccard similarity reaches a percentage. Elements are put
in one global order, rare ones first. Linked sets then share one element of a short
prefix each, and two elements of a prefix longer by one.

* Small sets enumerate all pairs (subsets of size two) of their prefix; two small
  sets are compared only when they share such a pair.
* Large sets go through inverted lists of single elements, which also index the
  small sets near the boundary.

Enumerating costs p(p+1)/2 rows for a prefix of p elements, scanning p lists of a
mean length measured over the whole corpus; a set is small where enumerating is
the cheaper of the two.

Only components are wanted, not all pairs of a group. So each list first compares
its members with the one that has least of its own (the original of a group of
copies; a set in many lists takes the one it meets most often), and then only members of different components with each other. Equal sets
are one set from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.selection import join_on_id
from quaystar.llm.textbatches import map_texts, text_bytes, text_slices
from quaystar.llm.words import mixed, shingle_sets
from quaystar.operators.components import link_components
from quaystar.workspace import shared_root, stored

SLICE_BYTES = 1 << 20
COUNTED_AT_ONCE = 3_000_000
#: Most frequent n-grams kept in memory by every task; it bounds their table, not the result.
COMMON_LIMIT = 1 << 20
PAIR, INDEXED, LARGE = 0, 1, 2


def _set_key(shingles: np.ndarray) -> int | None:
    """64-bit key of a set; None for an empty one."""
    if not len(shingles):
        return None
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(part: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return shingle_sets(*text_bytes(part.column(1)), words)


def keyed_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``key`` of each document's set; equal sets have equal keys."""

    def convert(part: pa.RecordBatch) -> dict:
        sets = _sets(part, words)
        return {"doc_id": part.column(0), "n_shingles": [len(s) for s in sets], "key": pa.array(map(_set_key, sets), pa.int64())}

    return map_texts(docs, convert, "doc_id long, n_shingles long, key long", slice_bytes=SLICE_BYTES)


def common_shingles(docs: DataFrame, words: int, total: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The most frequent n-grams (sorted hashes and their counts), and the mean length of the other lists.

    Counts cover all documents: tasks count millions of n-grams at a time, leave out
    those seen once there, and Spark adds up the rest. The least count of a common n-gram
    is the lowest that at most ``COMMON_LIMIT`` n-grams reach.
    """

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        again = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(found[again].view(np.int64)), pa.array(counts[again])], names=["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches, SLICE_BYTES):
            held += _sets(part, words)
            size += sum(map(len, held[-part.num_rows :]))
            if size > COUNTED_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    counts = docs.select("doc_id", "text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts, "shingle-counts")
    steps = counts.groupBy(F.floor(4 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    reached = np.cumsum([step["count"] for step in steps])
    least = next((2 ** ((step.step + 1) / 4) for step, n in zip(steps, reached) if n > COMMON_LIMIT), 2)
    rare = F.when(F.col("n") < least, F.col("n").cast("double") * F.col("n"))
    table = counts.where(F.col("n") >= least).select("shingle", "n").union(
        counts.agg(F.lit(None).cast("long"), F.coalesce(F.sum(rare), F.lit(0)).cast("long"))
    ).toArrow()
    shingles, n = table.column(0).combine_chunks(), table.column(1).to_numpy()
    is_count = shingles.is_valid().to_numpy(zero_copy_only=False)
    hashes = shingles.fill_null(0).to_numpy()[is_count].view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], n[is_count][order], 1 + float(n[~is_count].sum()) / max(1, total)


def signatures(docs: DataFrame, words: int, percent: int, common: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Rows by which sets find each other: ``signature``, the set's ``key`` and size ``n``, ``place`` and ``role``.

    ``place`` is how many elements of the set come before the signature's first one.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(common[:2])
    list_length = common[2]
    prefix = lambda n: n - -(-percent * n // 100) + 1
    boundary = 2
    while prefix(boundary) <= 1 + 2 * list_length:
        boundary += 1

    def convert(part: pa.RecordBatch) -> dict | None:
        hashes, counts = frequent.value
        out, seen = [], set()
        for shingles in _sets(part, words):
            n, key = len(shingles), _set_key(shingles)
            if n < 2 or key in seen:  # a set of one element is like its equals only
                continue
            seen.add(key)
            wanted = prefix(n) + 1
            at = np.minimum(np.searchsorted(hashes, shingles), max(0, len(hashes) - 1))
            often = hashes[at] == shingles if len(hashes) else np.zeros(n, bool)
            first = shingles[~often][:wanted]
            if len(first) < wanted:
                rest = np.flatnonzero(often)
                first = np.concatenate([first, shingles[rest[np.argsort(counts[at[rest]], kind="stable")]][: wanted - len(first)]])
            if n >= boundary or 100 * n >= percent * boundary:
                out.append((mixed(first[:-1]), key, n, np.arange(wanted - 1), LARGE if n >= boundary else INDEXED))
            if n < boundary:
                a, b = np.triu_indices(len(first), 1)
                out.append((mixed(mixed(first[a]) + first[b]), key, n, a, PAIR))
        if not out:
            return None
        sizes = [len(x[0]) for x in out]
        return {
            "signature": np.concatenate([x[0] for x in out]).view(np.int64),
            "key": np.repeat(np.array([x[1] for x in out], np.int64), sizes),
            "n": np.repeat([x[2] for x in out], sizes),
            "place": np.concatenate([x[3] for x in out]),
            "role": np.repeat([x[4] for x in out], sizes),
        }

    return map_texts(docs, convert, "signature long, key long, n int, place int, role int", slice_bytes=SLICE_BYTES)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and places leave room for enough common elements, if this signature is the first they share."""
    at = lambda side, name: F.col(f"{side}.{name}")
    left = F.least(at(a, "n") - at(a, "place"), at(b, "n") - at(b, "place"))
    fits = (100 + percent) * left >= percent * (at(a, "n") + at(b, "n"))
    return fits & (at(a, "key") != at(b, "key")) & ((at(a, "role") != INDEXED) | (at(b, "role") != INDEXED))


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The set of each wanted document beside every ``pair`` it is wanted for; ``wanted`` has ``doc_id`` and ``pair``."""

    def convert(part: pa.RecordBatch) -> dict:
        hub, member = part.column(0).flatten()
        return {"hub": hub, "member": member, "shingles": [s.tobytes() for s in _sets(part, words)]}

    texts = join_on_id(docs, wanted)
    return map_texts(texts, convert, "hub long, member long, shingles binary", "pair", slice_bytes=SLICE_BYTES)


def linked_pairs(docs: DataFrame, keyed: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (keys ``hub`` and ``member``) whose sets are alike enough, by their true intersection.

    A member's set travels once per pair, straight from the scan of its text to its hub's set.
    """
    owner = keyed.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    pair = F.struct("hub", "member").alias("pair")
    members = pairs.join(owner.withColumnRenamed("key", "member"), "member").select("doc_id", pair)
    hubs = pairs.select("hub").distinct().join(owner.withColumnRenamed("key", "hub"), "hub")
    of_hubs = _sets_of(docs, hubs.select("doc_id", F.struct("hub", F.col("hub").alias("member")).alias("pair")), words)
    both = _sets_of(docs, members, words).join(of_hubs.select("hub", F.col("shingles").alias("of_hub")), "hub")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["hub", "member"]).filter(pa.array(alike, pa.bool_()))

    return both.select("hub", "member", "shingles", "of_hub").mapInArrow(compare, "hub long, member long").distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    A document's set holds its distinct runs of ``words`` words, A to Z in lower case; a
    shorter text is one run; a NULL text or one without words has an empty set and
    links with nothing. Documents link when the Jaccard similarity of their sets is at
    least ``percent`` (over 50), and ``component_id`` is the smallest id reachable over
    links. Repeated rows are kept; other columns are ignored; an empty table gives no rows.

    N-grams and sets are compared by 64-bit hashes.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    keyed = keyed_sets(docs, words).checkpoint()
    total = keyed.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    rows = signatures(docs, words, percent, common_shingles(docs, words, total))
    shared = rows.groupBy("signature").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    lists = stored(rows.join(shared.select("signature"), "signature", "left_semi").distinct(), "inverted-lists")

    hubs = lists.groupBy("signature").agg(F.min(F.struct("place", "n", "key", "role")).alias("b"))
    near = lists.alias("a").join(hubs, "signature").where(_may_link("a", "b", percent))
    often = near.groupBy(F.col("a.key").alias("member"), F.col("b.key").alias("hub")).count()
    pairs = often.groupBy("member").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")).checkpoint()
    links = linked_pairs(docs, keyed, pairs, words, percent).checkpoint()
    labels = link_components(links).withColumnRenamed("node", "key").checkpoint()

    labelled = lists.join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    main = labelled.groupBy("signature").agg(F.min(F.struct("place", "n", "key", "component")).alias("main"))
    apart = labelled.join(main, "signature").where("component <> main.component").drop("main")
    differ = F.col("a.component") != F.col("b.component")
    rest = apart.alias("a").join(labelled.alias("b"), "signature").where(differ & _may_link("a", "b", percent))
    one, other = (F.struct(f"{side}.n", f"{side}.key") for side in "ab")
    rest = rest.select(F.least(one, other).alias("hub"), F.greatest(one, other).alias("member")).distinct()
    rest = rest.select("hub.key", "member.key").toDF("hub", "member")
    for known in (pairs.select("hub", "member"), pairs.select(F.col("member").alias("hub"), F.col("hub").alias("member"))):
        rest = rest.join(known, ["hub", "member"], "left_anti")
    rest = rest.checkpoint()
    if not rest.isEmpty():
        links = links.unionByName(linked_pairs(docs, keyed, rest, words, percent)).checkpoint()
        labels = link_components(links).withColumnRenamed("node", "key")

    grouped = keyed.join(labels, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_similarity_components(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their runs of four words."""
    return similar_documents(spark.read.parquet(f"{sources_dir}/documents.parquet"), words=4, percent=85)
