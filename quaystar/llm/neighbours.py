"""Documents beside the next one in descending order of id, with one exchange of the texts.

Ranges of about equally many rows are cut by the ids alone. Every range also gets the first
document of the range after it, so neighbours are found inside ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

RANGE_ROWS = 4_000


def with_next(docs: DataFrame, **derived: Column) -> DataFrame:
    """``doc_id``, ``text`` and the columns ``derived`` from them, each also for the next document as ``next_...``.

    After the last document comes the first. A missing id comes last; rows with the same id go by
    their text, NULL first; every row is kept. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("at"))
    ranges = 1 + docs.count() // RANGE_ROWS
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = np.unique(np.array(docs.agg(F.percentile_approx("at", shares, max(10_000, 10 * ranges))).first()[0] or [], np.int64))

    @F.arrow_udf(LongType())
    def place(at: pa.Array) -> pa.Array:
        return pa.array(len(cuts) - np.searchsorted(cuts, at.to_numpy()))

    placed = docs.withColumn("place", place("at"))
    firsts = placed.groupBy("place").agg(F.max("at")).orderBy("place").collect()  # one row per range
    before = [firsts[i - 1][0] for i in range(len(firsts))]
    copied = spark.createDataFrame([(first, place) for (_, first), place in zip(firsts, before)], "at long, place long")
    copies = docs.join(F.broadcast(copied), "at").select("doc_id", "text", "at", "place", F.lit(True).alias("copy"))
    rows = placed.withColumn("copy", F.lit(False)).unionByName(copies).withColumns(derived)
    inside = Window.partitionBy("place").orderBy("copy", F.desc("at"), "text")
    columns = ("text", *derived)
    following = {f"next_{c}": F.lead(c).over(inside) for c in columns}
    return rows.withColumns(following).where(~F.col("copy")).select("doc_id", *columns, *following)
