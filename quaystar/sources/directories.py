"""Parquet tables of very many partition directories.

On a local disk Hadoop starts a ``chmod`` process for every file and folder that it creates. With
tens of thousands of small directories that takes nine tenths of the write. There, each task
writes its directories with Arrow into a hidden folder of its own, and once all tasks are done, their
directories are moved into the table. Other file systems get Spark's own writer. The layout is the same.

Spark's discovery of partitions takes time with the square of their number, so the values
of such tables are read from the paths of their files.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Characters that Spark writes as ``%`` and their code in the names of partition directories.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
#: The name that stands for NULL and empty text.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
BATCHES_PER_ROW_GROUP = 64


def _local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, None if it is not on a local disk."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(place).toUri().getPath() if files.getUri().getScheme() == "file" else None


def _runs(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows with equal values in the last ``width`` columns: these values, and the other columns."""
    for batch in batches:
        rows, start = batch.select(batch.schema.names[:-width]), 0
        for values, run in groupby(zip(*(column.to_pylist() for column in batch.columns[-width:]))):
            length = sum(1 for _ in run)
            yield values, rows.slice(start, length)
            start += length


def _move(folder: str, target: str) -> None:
    """Move what ``folder`` holds into ``target``, where some of its directories may exist."""
    for name in os.listdir(folder):
        if os.path.isdir(f"{target}/{name}"):
            _move(f"{folder}/{name}", f"{target}/{name}")
        else:
            os.rename(f"{folder}/{name}", f"{target}/{name}")


def write_directories(rows: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``rows`` with a directory per value of ``partition_by`` and one file per directory and task.

    ``mode`` is ``overwrite`` or ``append``. Readers see no row before all tasks are done.
    """
    spark = rows.sparkSession
    target = _local_path(spark, path)
    if target is None:
        rows.write.mode(mode).partitionBy(*partition_by).parquet(path)
        return
    if mode == "overwrite":  # Spark replaces the table by an empty one
        unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        rows.limit(0).write.mode(mode).options(**unmarked).partitionBy(*partition_by).parquet(path)
    staged = f"{target}/_written-{uuid.uuid4().hex}"
    written_by = {"org.apache.spark.version": spark.version}  # so Spark reads dates before 1900 as they are

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = uuid.uuid4().hex
        file = f"part-{TaskContext.get().partitionId():05d}-{attempt}.parquet"
        for values, run in groupby(_runs(batches, len(partition_by)), itemgetter(0)):
            names = (NO_VALUE if v is None else ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) for v in values)
            directory = "/".join([staged, attempt, *(f"{c}={name}" for c, name in zip(partition_by, names))])
            os.makedirs(directory)
            out = None
            for pieces in batched(map(itemgetter(1), run), BATCHES_PER_ROW_GROUP):
                group = pa.Table.from_batches(pieces).replace_schema_metadata(written_by)
                out = out or pq.ParquetWriter(f"{directory}/{file}", group.schema, write_page_checksum=True)
                out.write_table(group)
            out.close()
        if os.path.isdir(f"{staged}/{attempt}"):
            yield pa.RecordBatch.from_pydict({"attempt": [attempt]})

    values = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(f"_value_{c}") for c in partition_by]
    ordered = rows.select(*(c for c in rows.columns if c not in partition_by), *values)
    ordered = ordered.sortWithinPartitions(*(f"_value_{c}" for c in partition_by))
    try:
        for finished in ordered.mapInArrow(write, "attempt string").collect():
            _move(f"{staged}/{finished.attempt}", target)
        Path(target, "_SUCCESS").touch()
    finally:
        shutil.rmtree(staged, ignore_errors=True)


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _from_path(field: StructField) -> Column:
    """The value of a partition column, which the path of a file names."""
    name = F.regexp_extract(_decoded(F.col("_metadata.file_path")), f".*/{re.escape(field.name)}=([^/]*)/", 1)
    return F.nullif(_decoded(name), F.lit(NO_VALUE)).cast(field.dataType).alias(field.name)


def read_directories(spark: SparkSession, paths: Sequence[str], schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """Rows with the columns of ``schema``; a filter on ``partition_by`` still opens every file."""
    in_files = StructType([f for f in schema.fields if f.name not in partition_by])
    rows = spark.read.schema(in_files).option("recursiveFileLookup", True).parquet(*paths)
    return rows.select(*(_from_path(f) if f.name in partition_by else F.col(f.name) for f in schema.fields))
