"""Token counts of whole texts, without keeping any ids.

Texts are cut at boundaries that no token crosses, new pieces are encoded in
batches of about equal bytes, and only lengths come back. The count is a narrow
step on the scan: no shuffle, and memory bounded by the longest text.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.textbatches import map_texts, text_bytes
from quaystar.llm.tokenpieces import library_cache, tokenizer_file


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's text.

    Counts are those of the tokenizers library without added special tokens,
    truncation or padding. A NULL text counts as empty: 0 bytes, 0 tokens. Repeated
    rows and ids are kept; an empty table gives an empty result; other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text("utf-8")

    def convert(part: pa.RecordBatch) -> dict:
        starts = text_bytes(part.column(1))[1]
        counts = library_cache(definition, "lengths")(part.column(1).to_pylist())
        return {"doc_id": part.column(0), "n_bytes": starts[1:] - starts[:-1], "n_tokens": [sum(c) for c in counts]}

    return map_texts(docs, convert, "doc_id long, n_bytes long, n_tokens long", id_col, text_col)


def document_token_counts(spark: SparkSession, sources_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context ``limit``."""
    docs = spark.read.parquet(f"{sources_dir}/documents.parquet")
    counts = count_tokens(docs, tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
