"""How partitioned tables are written: few files, created by all tasks alike."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quaystar.sources.files import read_table, write_table


def test_tasks_share_the_directories_and_large_ones_are_split(spark, scratch):
    # Made-up rows: 120 small stations with two kinds each, and one station with most of the rows.
    small = spark.range(240).select("id", (F.col("id") % 120).cast("string").alias("station"), F.when(F.col("id") < 120, "a").alias("kind"))
    large = spark.range(240, 2240).select("id", F.lit("large").alias("station"), F.lit("a").alias("kind"))
    rows = small.unionByName(large)
    write_table(rows, f"{scratch}/t", ("station", "kind"))

    files = [f.relative_to(f"{scratch}/t") for f in Path(scratch, "t").rglob("*.parquet")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_directory = Counter(f.parent for f in files)
    assert 1 < per_directory.pop(Path("station=large/kind=a")) <= tasks
    assert len(per_directory) == 240 and set(per_directory.values()) == {1}
    per_task = Counter(f.name.split("-")[1] for f in files)
    assert len(per_task) > tasks / 2 and max(per_task.values()) < len(files) / 2
    assert sorted(map(str, read_table(spark, f"{scratch}/t", rows.schema).collect())) == sorted(map(str, rows.collect()))


def test_names_and_values_are_those_of_the_spark_writer(spark, scratch):
    # Made-up values: everything that directory names escape, NULL and empty text, and a time of the old calendar.
    texts = ["a/b:c=d", "é [1] ^{2}%41", "q'\"?*#\\", " ", "1+1%2B", "", None, "\t\x7f"]
    rows = spark.createDataFrame([(i, t, i % 2 or None) for i, t in enumerate(texts * 3)], "id long, kind string, n int")
    rows = rows.selectExpr("*", "timestamp'1500-01-01 00:00:00' as time", "array(id) as ids")
    rows.write.partitionBy("kind", "n").parquet(f"{scratch}/spark")
    for mode in ("overwrite", "overwrite", "append"):
        write_table(rows, f"{scratch}/t", ("kind", "n"), mode)
    directories = [{str(f.parent.relative_to(top)) for f in top.rglob("*.parquet")} for top in (Path(scratch, "spark"), Path(scratch, "t"))]
    assert directories[0] == directories[1]
    expected = sorted(map(str, read_table(spark, f"{scratch}/spark", rows.schema).collect() * 2))
    for read_from_paths in ((), ("kind", "n")):
        assert sorted(map(str, read_table(spark, f"{scratch}/t", rows.schema, read_from_paths).collect())) == expected
    assert not list(Path(scratch, "t").glob("_written-*"))


def test_many_directories_take_no_process_each(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "string(id) as station")
    threads = spark._jvm.java.lang.management.ManagementFactory.getThreadMXBean()
    before = threads.getTotalStartedThreadCount()  # Java starts threads for each process
    write_table(rows, f"{scratch}/t", ("station",))
    assert threads.getTotalStartedThreadCount() - before < 500
