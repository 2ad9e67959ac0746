"""Connected components by alternating large-star and small-star steps.

Each step replaces a node's links by links to the smallest node it can see, so a
chain of n nodes settles in a number of steps that grows with the logarithm of n
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). A step is
one grouped minimum, combined before the shuffle, and one equi-join that adaptive
execution can split, so a node with very many links never gathers in one task.
The links are checkpointed after every pair of steps, so a lost executor repeats
one pair of steps only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystar.workspace import shared_root


def _linked_to_least(links: DataFrame) -> DataFrame:
    """Links (u, v) joined with ``least``, the smallest of u and all its v."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").withColumn("least", F.least("u", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    starred = _linked_to_least(links)
    moved = starred.select(F.col("v").alias("u"), F.col("least").alias("v"))
    own = starred.select("u", F.col("least").alias("v"))
    return moved.unionByName(own).where("u <> v").distinct()


def link_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node, itself excepted.

    ``links`` has two columns of one ordered type; direction, repeats, self-links and
    rows with a NULL end do not matter. Returns ``node`` and ``component``, one row
    per node that is not the smallest of its component; nodes without a row are
    their own component. Runs until the links settle, however long the chains are.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    current = (
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    )
    state = None
    while True:
        digest = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if tuple(digest) == state or digest[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = tuple(digest)
        current = _small_star(_large_star(current)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node, where nodes are linked when they share a key.

    ``nodes`` has one column ``id``; ``edges`` has ``id`` and ``key``. Returns ``id``,
    ``component`` (smallest id of its component) and ``component_size``. Ids with no
    edge form components of one.
    """
    least = edges.groupBy("key").agg(F.min("id").alias("least"))
    found = link_components(edges.join(least, "key").select("id", "least"))
    labels = (
        nodes.select("id")
        .distinct()
        .join(found.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")
