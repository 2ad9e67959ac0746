"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, so every decision
takes effect on all later ones. All stages but the last return documents with
their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.ngram_join import similar_documents
from quaystar.llm.packing import packed_documents
from quaystar.llm.quality_classifier import fit_quality_model, score_quality
from quaystar.llm.quality_rules import judge
from quaystar.llm.selection import join_on_id
from quaystar.llm.suffix_dedup import remove_repeats
from quaystar.workspace import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return join_on_id(docs, ids.select("doc_id").distinct(), "left_anti").select(docs.columns)


def reject_by_rules(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return _without(docs, judge(docs).where("not kept"))


def reject_by_classifier(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Drop documents that a classifier scores as poor; it learns from the labelled raw documents."""
    raw, labels = (spark.read.parquet(f"{sources_dir}/{name}.parquet") for name in ("documents", "labels"))
    return _without(docs, score_quality(docs, fit_quality_model(raw, labels)).where("score < 0.3"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its runs of five words."""
    return _without(docs, similar_documents(docs, words=5, percent=80).where("doc_id <> component_id"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that a document with a smaller id holds too; a character cut in two goes whole."""
    kept = remove_repeats(docs, as_text=True).select("doc_id", F.col("kept").alias("text"))
    others = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    return join_on_id(kept, others).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sources_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of up to 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_by_classifier),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next stage."""
    docs = spark.read.parquet(f"{sources_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sources_dir), name.replace(" ", "-"))
    return docs
