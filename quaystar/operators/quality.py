"""Run-time data-quality checks as rows of a report.

A check is an aggregate expression (its observed value) and a pass rule on that
value. All checks of one table are evaluated in a single aggregate, so a table is
scanned once however many checks it has; the report is a DataFrame of
``table_name, check_name, observed, passed`` that can be queried, stored or
enforced. Enforcing collects only those few report rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quaystar.functions.numeric import clamp_lower_bound
from quaystar.operators.aggregates import deal_by_key

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("check_name", StringType(), False),
        StructField("observed", DoubleType(), True),
        StructField("passed", BooleanType(), False),
    ]
)


class CheckFailed(ValueError):
    """Raised when a run-time check of a table fails."""


@dataclass(frozen=True)
class Check:
    name: str
    observed: Column
    passes: Callable[[Column], Column]
    #: Columns whose values the check compares with each other, if any.
    among: tuple[str, ...] = ()


def non_empty() -> Check:
    """Passes when the table has at least one row; observed is the row count."""
    return Check("non_empty", F.count(F.lit(1)), lambda o: o > 0)


def unique_key(*keys: str) -> Check:
    """Passes when no key value repeats; observed is rows minus distinct key values.

    NULL counts as one value: one NULL key passes, two fail.
    """
    if len(keys) == 1:
        distinct = F.count_distinct(keys[0]) + F.coalesce(F.max(F.col(keys[0]).isNull().cast("int")), F.lit(0))
    else:
        distinct = F.count_distinct(F.struct(*keys))
    return Check("unique_key", F.count(F.lit(1)) - distinct, lambda o: o == 0, keys)


def minimum_above(column: str, threshold: float, where: Column | None = None, name: str | None = None) -> Check:
    """Passes when the minimum of ``column`` (NULLs ignored) is strictly above ``threshold``.

    With no value at all the observed minimum is NULL and the check fails instead of
    raising.
    """
    value = F.col(column) if where is None else F.when(where, F.col(column))
    return Check(name or f"{column}_above_{threshold:g}", F.min(value), lambda o: o > F.lit(threshold))


def count_where(name: str, condition: Column) -> Check:
    """Counts the rows meeting ``condition`` for the report; always passes."""
    return Check(name, F.count_if(condition), lambda o: F.lit(True))


def check_report(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one aggregate and return one report row per check.

    Rows are dealt out by a key that must be unique, so no task holds the keys of a whole input split.
    """
    if among := next((c.among for c in checks if c.among), ()):
        df = deal_by_key(df, *among)
    agg = df.agg(*[c.observed.cast("double").alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c.name).alias("check_name"),
            F.col(f"_c{i}").alias("observed"),
            F.coalesce(c.passes(F.col(f"_c{i}")), F.lit(False)).alias("passed"),
        )
        for i, c in enumerate(checks)
    ]
    return agg.select(F.inline(F.array(*rows))).select(
        F.col("table_name"), F.col("check_name"), F.col("observed"), F.col("passed")
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce(report: DataFrame) -> list[tuple]:
    """Raise ``CheckFailed`` naming every failed check; return the report rows otherwise."""
    rows = [tuple(r) for r in report.collect()]
    failed = [r for r in rows if not r[3]]
    if failed:
        detail = "; ".join(f"{t}.{c} observed {o}" for t, c, o, _ in failed)
        raise CheckFailed(f"failed checks: {detail}")
    return rows


def repair_range(df: DataFrame, lo: str, hi: str) -> DataFrame:
    """Raise ``hi`` to ``lo`` on rows where ``hi < lo``; NULLs and equal values are left alone.

    The repair is applied unconditionally: rows that already satisfy the range are
    unchanged, so there is no need to count first, and repairing twice equals
    repairing once. Pair it with ``count_where`` on ``lo > hi`` to report how many
    rows it changed.
    """
    return df.withColumn(hi, clamp_lower_bound(lo, hi))
