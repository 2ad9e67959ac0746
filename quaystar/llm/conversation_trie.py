"""Prefix trie of conversations: which ones open with the same turns, and what sharing them would save.

The trie is a z-fast trie kept as a table. A compacted node stands for an edge of
turns without a branch, and is found by hash at its grip: the depth inside the edge
that the highest power of two divides. A conversation finds where it leaves the
trie by a fat binary search, which probes only such depths, so long conversations
take a logarithmic number of joins.

Conversations are inserted in batches. All that wait are located at once; of those that
leave at the same place with the same next turn, one becomes a new edge and the others
go on from there in the next batch. Equal conversations are one path from the start.

Values of whole subtrees come from pointer doubling over the compacted nodes. At the end,
edges are expanded to one row per prefix. Texts are hashed where they are read and
never move; prefixes are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.workspace import stored

PREFIX = "struct<key:bigint,bytes:bigint>"
ROOT = f"cast(named_struct('key', 0, 'bytes', 0) as {PREFIX})"


def conversation_paths(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (turns) and ``path``: hash and bytes of text of every prefix, the empty one first."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = conversations.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("said"), F.octet_length(text).alias("bytes")
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "said")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    prefix = F.struct(F.bit_xor(F.xxhash64("place", "said")).over(so_far).alias("key"), F.sum("bytes").over(so_far).alias("bytes"))
    prefixes = said.withColumn("place", F.row_number().over(in_order)).select("conv_id", "place", prefix.alias("prefix"))
    paths = prefixes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "prefix"))).alias("turns"))
    path = F.concat(F.array(F.expr(ROOT)), F.coalesce("turns.prefix", F.array().cast(f"array<{PREFIX}>")))
    every = conv_ids.select("conv_id").distinct().join(paths, "conv_id", "left")
    return every.select("conv_id", path.alias("path"), F.coalesce(F.size("turns"), F.lit(0)).alias("depth"))


def _fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    places = f"(length(bin({low} ^ {high})) - 1)"
    return F.expr(f"shiftleft(shiftright({high}, {places}), {places})")


def _nodes(edges: DataFrame) -> DataFrame:
    """Compacted nodes from ``top``, ``depth`` and ``edge`` (prefixes from the parent's to the node's own)."""
    at = lambda place: F.get("edge", place)["key"]
    return edges.select(
        "top", "depth", "edge",
        at(F.col("depth") - F.col("top")).alias("key"),
        at(F.lit(0)).alias("parent"),
        at(F.lit(1)).alias("first"),
        at(_fattest("top", "depth") - F.col("top")).alias("grip"),
    )


def _left_at(waiting: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Where each waiting path leaves the trie: ``at``, the turns it shares, and ``node``, the edge it leaves inside."""
    grips = nodes.select(F.col("grip").alias("probe"), F.col("key").alias("end"), F.col("top").alias("end_top"), F.col("depth").alias("end_depth"))
    found = waiting.withColumns({"low": F.col("at"), "high": F.col("depth")})
    for _ in range(longest.bit_length()):
        fat = F.when(F.col("low") < F.col("high"), _fattest("low", "high"))
        probed = found.withColumn("fat", fat).withColumn("probe", F.get("path", "fat")["key"])
        whole = F.expr("end_depth <= depth and get(path, end_depth).key = end")
        found = probed.join(grips, "probe", "left").select(
            *waiting.columns,
            F.when(F.col("fat").isNull() | F.col("end").isNull(), F.col("low")).when(whole, F.col("end_depth")).otherwise(F.col("end_top")).alias("low"),
            F.when(F.col("fat").isNull(), F.col("high")).when(F.col("end").isNull(), F.col("fat") - 1)
            .when(whole, F.col("high")).otherwise(F.col("end_top")).alias("high"),
        )
    edges = nodes.select("first", F.col("key").alias("node"), F.col("depth").alias("node_depth"), "edge")
    shared = F.expr("size(filter(sequence(0, least(depth, node_depth) - low), i -> get(path, low + i).key = get(edge, i).key)) - 1")
    return (
        found.withColumn("first", F.expr("get(path, low + 1).key"))
        .join(edges, "first", "left")
        .withColumn("at", F.col("low") + F.when(F.col("node").isNull(), 0).otherwise(shared))
        .withColumn("node", F.when(F.col("at").between(F.col("low") + 1, F.col("node_depth") - 1), F.col("node")))
        .select(*waiting.columns, "node")
    )


def _split(nodes: DataFrame, cuts: DataFrame) -> DataFrame:
    """``nodes`` with every edge cut at its depths in ``cuts`` (``node``, ``at``)."""
    depths = cuts.groupBy(F.col("node").alias("key")).agg(F.collect_set("at").alias("cuts"))
    pieces = nodes.join(depths, "key", "left").withColumn(
        "ends", F.sort_array(F.concat(F.array("top", "depth"), F.coalesce("cuts", F.array().cast("array<int>"))))
    )
    piece = pieces.select("edge", F.col("top").alias("origin"), "ends", F.explode(F.sequence(F.lit(0), F.size("ends") - 2)).alias("i"))
    return _nodes(piece.selectExpr(
        "get(ends, i) as top", "get(ends, i + 1) as depth", "slice(edge, get(ends, i) - origin + 1, get(ends, i + 1) - get(ends, i) + 1) as edge"
    ))


def compacted_trie(paths: DataFrame) -> DataFrame:
    """Compacted nodes of the trie of all ``paths`` (``key``, ``depth``, ``path``, one row per distinct path)."""
    waiting = stored(paths.where("depth > 0").select("key", "depth", "path", F.lit(0).alias("at")), "waiting-paths")
    nodes = _nodes(waiting.limit(0).select(F.lit(0).alias("top"), "depth", F.col("path").alias("edge")))
    while longest := waiting.agg(F.max("depth")).first()[0]:
        left = stored(_left_at(waiting, nodes, longest), "left-paths")
        beyond = left.where("at < depth").withColumn("next", F.expr("get(path, at + 1).key"))
        chosen = beyond.groupBy("next").agg(F.min("key").alias("key")).select("key")
        new = beyond.join(chosen, "key").selectExpr("at as top", "depth", "slice(path, at + 1, depth - at + 1) as edge")
        nodes = stored(_split(nodes, left.where("node is not null").select("node", "at")).unionByName(_nodes(new)), "trie-nodes")
        waiting = stored(beyond.join(chosen, "key", "left_anti").select(waiting.columns), "waiting-paths")
    return nodes


def _subtree_values(nodes: DataFrame, own: DataFrame) -> DataFrame:
    """Sums over each node's subtree of the columns of ``own`` beside ``key``; ``conv_id`` is the least instead.

    Every pass adds what lies twice as far below, so passes grow with the logarithm of the height.
    """
    merged = [F.min(c).alias(c) if c == "conv_id" else F.sum(c).alias(c) for c in own.columns if c != "key"]
    values, up = own, nodes.select("key", F.col("parent").alias("above"))
    while not up.isEmpty():
        gained = values.join(up, "key").groupBy("above").agg(*merged).withColumnRenamed("above", "key")
        values = stored(values.unionByName(gained).groupBy("key").agg(*merged), "subtree-values")
        higher = up.select(F.col("key").alias("above"), F.col("above").alias("higher"))
        up = stored(up.where("above <> 0").join(higher, "above").select("key", F.col("higher").alias("above")), "higher-nodes")
    return values


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each ``key``, in ascending order.

    Ids are sorted by Spark and hashed as they stream by, so many equal conversations need no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != now or digest is None:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = key, sha256(str(conv_id).encode())
                else:
                    digest.update(f",{conv_id}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(run, "key long, ends_sha256 string")


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening sequence of turns, the empty one included.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn. Turns go by
    ``turn``, NULL first, ties by role and then in a fixed order; repeated rows are turns of
    their own; a NULL role or text is empty; rows with a NULL ``conv_id`` take no part; other
    columns are ignored. ``conv_ids`` may name conversations without turns as well. Without
    conversations there are no rows.

    A row's members are the conversations that open with its turns. ``conv_id`` is the least of
    them, ``depth`` the number of turns, ``parent_conv_id`` the ``conv_id`` of the sequence without
    its last turn, ``n_convs`` the members, ``n_children`` the sequences longer by one turn and
    ``n_leaves`` the complete ones below (or the row itself). ``saved_tokens`` adds up, over
    the row and all below, the bytes of the last text times the members but one: what is
    saved by processing a shared turn once. ``ends_sha256`` digests the ids of members that end there.
    """
    conversations = conversations.where("conv_id is not null")
    ids = conversations.select("conv_id") if conv_ids is None else conv_ids.where("conv_id is not null")
    paths = stored(conversation_paths(conversations, ids).withColumn("end", F.expr("get(path, depth)")), "conversation-paths")
    distinct = stored(paths.groupBy(F.col("end.key").alias("key")).agg(
        F.first("depth").alias("depth"), F.first("path").alias("path"), F.first("end.bytes").alias("bytes"),
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
    ), "distinct-paths")
    nodes = compacted_trie(distinct)

    children = nodes.groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "key")
    root = distinct.limit(1).select(
        F.lit(0).cast("long").alias("key"), F.lit(None).cast("long").alias("parent"), F.lit(-1).alias("top"), F.lit(0).alias("depth"),
        F.array(F.expr(ROOT), F.expr(ROOT)).alias("edge"),
    )
    every = nodes.select(root.columns).unionByName(root).join(children, "key", "left").fillna(0, "n_children")
    edge_bytes = F.expr("get(edge, depth - top).bytes - get(edge, 0).bytes")
    own = every.join(distinct.select("key", "bytes", "n_convs", "conv_id"), "key", "left").select(
        "key",
        "conv_id",
        F.coalesce("n_convs", F.lit(0)).alias("n_convs"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        (F.coalesce(F.col("n_convs") * F.col("bytes"), F.lit(0)) - edge_bytes).alias("bytes"),
    )
    values = _subtree_values(nodes, own)

    above = values.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    known = every.join(values, "key").join(above, "parent", "left").join(_digests(paths.select("end.key", "conv_id")), "key", "left")
    prefix = known.withColumn("d", F.explode(F.sequence(F.col("top") + 1, F.col("depth")))).withColumn("last", F.col("d") == F.col("depth"))
    before = F.expr("get(edge, d - 1 - top).bytes")
    return prefix.select(
        "conv_id",
        F.col("d").cast("long").alias("depth"),
        F.when(F.col("d") == F.col("top") + 1, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(F.col("last"), F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        (F.col("bytes") - F.col("n_convs") * before + before - F.expr("get(edge, 0).bytes")).alias("saved_tokens"),
        F.when(F.col("last") & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(sha256().hexdigest()).alias("ends_sha256"),
    )
