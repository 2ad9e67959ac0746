"""Grouped counts, rates and rankings used by the analytical queries.

Every aggregate here is a ``groupBy`` with built-in aggregate functions, so Spark
combines partial results map-side before the shuffle: the shuffled volume is
bounded by the number of groups per task, and a key that holds a large share of
the rows is reduced to one partial row per task rather than sent whole to one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystar.functions.numeric import percentage


def _cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def deal_by_key(df: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """Deal rows to ``times`` as many tasks as a shuffle has, by ``keys``, before grouping by these and maybe more columns.

    For keys that few rows share. Combining such rows map-side removes next to nothing, yet a task holds every
    key of its input split, and well compressed files have many millions of rows in a split. Dealt out first,
    a task holds its even share, and grouping needs no further exchange.
    """
    return df.repartition(times * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, in tasks that hold an even share of them, though some values may be very frequent.

    Repeats of a value are first removed in many tasks at once, so that none has to read them all.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.withColumn("_share", F.pmod(F.monotonically_increasing_id(), F.lit(tasks)))
    fewer = deal_by_key(spread, *df.columns, "_share").distinct().drop("_share")
    return deal_by_key(fewer, *df.columns).distinct()


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per group, the NULL group included."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def group_rate(
    df: DataFrame,
    keys: Sequence[str | Column],
    flag: Column,
    total_name: str,
    hit_name: str,
    rate_name: str,
) -> DataFrame:
    """Rows per group, rows where ``flag`` holds, and the percentage, in one aggregate.

    One conditional aggregate replaces two grouped counts and a join of them.
    """
    return (
        df.groupBy(*_cols(keys))
        .agg(F.count(F.lit(1)).alias(total_name), F.count_if(flag).alias(hit_name))
        .withColumn(rate_name, percentage(hit_name, total_name))
    )


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` groups with the largest ``measure``, ties broken by the keys ascending, NULLs last.

    Sort plus limit plans as a per-task top-k followed by one merge of k rows per
    task, never a full sort.
    """
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order).limit(k)


def with_share(df: DataFrame, count_col: str, share_name: str) -> DataFrame:
    """Add each group's percentage of the column total.

    The window spans the whole result, so it must follow an aggregation whose group
    count is bounded (categories, stations), never raw rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_name, percentage(count_col, total))


def counts_side_by_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_name: str, right_name: str
) -> DataFrame:
    """Full outer join of two grouped counts on ``keys``; a group missing on one side counts 0.

    Both sides are already aggregated, so the join moves one row per group.
    """
    joined = left.join(right, list(keys), "full_outer")
    return joined.select(
        *keys,
        F.coalesce(F.col(left_name), F.lit(0)).cast("bigint").alias(left_name),
        F.coalesce(F.col(right_name), F.lit(0)).cast("bigint").alias(right_name),
    )
