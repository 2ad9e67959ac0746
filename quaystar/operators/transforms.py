"""Row-wise table transformations shared by the builders.

Each is a lazy DataFrame-to-DataFrame function made of built-in expressions, so it
stays inside whole-stage code generation and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from quaystar.workspace import stored

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once; unmapped columns keep their name, unused entries are ignored.

    Renaming in one projection avoids chained renames (a to b, then b to c).
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column; columns absent from ``df`` are skipped."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def default_member_row(spark: SparkSession, schema: StructType, text: str, number: int) -> DataFrame:
    """One row typed by ``schema``: ``text`` in every string column, ``number`` in numeric ones."""
    values = []
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            values.append(F.lit(text).alias(f.name))
        elif isinstance(f.dataType, _NUMERIC):
            values.append(F.lit(number).cast(f.dataType).alias(f.name))
        else:
            values.append(F.lit(None).cast(f.dataType).alias(f.name))
    return spark.range(1).select(*values)


def append_default_member(dim: DataFrame, text: str, number: int) -> DataFrame:
    """Append the row standing for "no member" to a dimension, typed from the dimension itself.

    Typing the row from the dimension keeps float and int columns as they are, where
    a row inferred from Python literals would widen them to double and long.
    """
    row = default_member_row(dim.sparkSession, dim.schema, text, number)
    return dim.unionByName(row)


def add_surrogate_key(df: DataFrame, name: str, offset: int = 0) -> DataFrame:
    """Add a unique long id per row, repeats included, all of them at least ``offset``.

    Ids come from the partition index and the row position inside it: unique without
    a shuffle or a global sort, with gaps. When the rows reach this step through
    narrow operators only, a recomputed task reproduces the same ids. ``offset``
    lets a later batch take ids above those already issued.
    """
    ids = F.monotonically_increasing_id()
    return df.withColumn(name, ids + F.lit(offset) if offset else ids)


def add_dense_key(df: DataFrame, name: str, first: int = 0) -> tuple[DataFrame, int]:
    """Number the rows ``first``, ``first + 1`` and so on without gaps; also return the next free id.

    The rows are stored once, so that counting and numbering see the same partitions. Only one
    count per partition reaches the driver.
    """
    slice_and_row = stored(df.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    in_slice = F.shiftright("_place", 33).alias("_slice")
    sizes = slice_and_row.groupBy(in_slice).count().orderBy("_slice").collect()
    starts = list(accumulate((row["count"] for row in sizes), initial=first))
    offsets = df.sparkSession.createDataFrame([(row["_slice"], at) for row, at in zip(sizes, starts)], "_slice long, _start long")
    numbered = slice_and_row.withColumn("_slice", in_slice).join(F.broadcast(offsets), "_slice")
    id_of_row = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(name, id_of_row).drop("_slice", "_start", "_place"), starts[-1]


def stack_columns(parts: Sequence[tuple[DataFrame, str]], name: str) -> DataFrame:
    """Stack single columns of several tables into one column called ``name``, all rows kept."""
    frames = [df.select(F.col(c).alias(name)) for df, c in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
