"""Delimited-text and JSON scans, and Parquet table sinks and scans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quaystar.operators.transforms import fill_nulls, rename_columns
from quaystar.sources.directories import read_directories, write_directories


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rename: Mapping[str, str] | None = None,
    fill: Mapping[str, object] | None = None,
    sep: str = ";",
    mode: str = "PERMISSIVE",
    enforce_schema: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with a header and a declared schema, rename columns, fill NULLs.

    Columns bind by position to the declared schema; with the default permissive mode
    a value that does not parse becomes NULL and the row is kept. Inside a quoted field
    two quotes mean one, and backslashes are ordinary. Surrounding blanks
    are kept: names typed with trailing blanks are data. With ``multi_line`` quoted
    fields may hold line breaks; each file is then read by one task.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", mode)
        .option("enforceSchema", enforce_schema)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if rename:
        df = rename_columns(df, rename)
    return fill_nulls(df, fill or {})


def read_nested_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON records, one per line or, with ``multi_line``, one array spread over lines.

    A declared schema avoids the inference pass and, with only the used members
    named, reads less. Without one, Spark infers the schema in a distributed job.
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def infer_delimited_schema(
    spark: SparkSession,
    path: str,
    pinned_text: Iterable[str] = (),
    sep: str = ";",
    sampling_ratio: float = 1.0,
) -> StructType:
    """Infer column types of delimited text, keeping ``pinned_text`` columns as strings.

    Inference would read an all-digit code such as ``0087`` as the integer 87; pinning
    keeps its leading zeros. The returned schema is meant to be passed to
    ``read_delimited`` so the data is parsed once with the final types.
    """
    inferred = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(path)
        .schema
    )
    pinned = set(pinned_text)
    return StructType(
        [StructField(f.name, StringType(), True) if f.name in pinned else f for f in inferred.fields]
    )


def deal_to_directories(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Deal rows to tasks for a write partitioned by ``partition_by``, with few files and even tasks.

    All rows of a value of the first column go to one task, which writes its directories whole. Values with
    more rows than a task's even share are dealt out by directory instead, and directories with more rows
    than that by row, into as many files as they have shares. So however large the table grows, it has
    fewer than one file per directory and task more than it has directories.
    """
    first, tasks = partition_by[0], int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.groupBy(*(F.col(c).alias(f"_of_{c}") for c in partition_by)).agg(F.count(F.lit(1)).alias("_rows"))
    share = sizes.agg((F.sum("_rows") / tasks).alias("_share"))
    of_first = F.sum("_rows").over(Window.partitionBy(f"_of_{first}"))
    large = sizes.withColumn("_of_first", of_first).crossJoin(F.broadcast(share)).where("_of_first > _share")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partition_by]
    file = F.pmod(F.xxhash64(*(c for c in df.columns if c not in partition_by)), F.ceil(F.col("_rows") / F.col("_share")))
    place = F.when(F.col("_rows").isNotNull(), F.xxhash64(*partition_by, file)).alias("_place")
    return df.join(F.broadcast(large), same, "left").select(*df.columns, place).repartition(tasks, first, "_place").drop("_place")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a Parquet table, replacing it in full by default.

    Rows of partitioned tables are dealt out by directory first, so each directory gets one file, or a
    few if it holds a large share of the rows, and all tasks create equally many.
    """
    if partition_by:
        write_directories(deal_to_directories(df, partition_by), path, partition_by, mode)
    else:
        df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType, many_directories: Sequence[str] = ()) -> DataFrame:
    """Read a Parquet table back with its declared schema, columns in declared order.

    Partition values are decoded with the declared types, so a text partition
    column keeps its leading zeros and punctuation while numeric ones come back as
    numbers, and the column order of the schema is restored. Name the partition columns
    as ``many_directories`` if the table has more than some thousands of partitions.
    """
    if many_directories:
        return read_directories(spark, [path], schema, many_directories)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
