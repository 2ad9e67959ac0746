"""Quality classifier on learned subword embeddings.

Words and character n-grams are hashed to rows of an embedding table; a document is
the average of its rows, and a softmax layer gives the probability of each label.
Table and layer are trained together by stochastic gradient descent in numpy. As
the layer is linear, a trained table folds into one number per row, so scoring is
one lookup per n-gram inside the tasks that read the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.textbatches import map_texts, text_bytes
from quaystar.llm.words import word_hashes

BITS = 17
SLICE_BYTES = 1 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def feature_rows(data: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table rows of words and of n-grams of 3 and 4 bytes, each with where every text's rows begin.

    An n-gram may begin or end with a blank but holds none inside, so it lies in one word.
    """
    words, at = word_hashes(data, starts)
    found = [((words >> np.uint64(64 - BITS)).astype(np.int32), at)]
    if len(data) < 4:
        return found
    quads = np.ndarray(len(data) - 3, "<u4", np.ascontiguousarray(data), strides=(1,)).astype(np.uint32)
    inner = ~_BLANK[data]
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    for grams, seed, size in ((quads & np.uint32(0xFFFFFF), 0x9E3779B1, 3), (quads, 0x85EBCA77, 4)):
        valid = inner[1:-2] & (text[:-3] == text[size - 1 : len(data) - 4 + size])
        if size == 4:
            valid &= inner[2:-1]
        kept = np.flatnonzero(valid)
        found.append((((grams[kept] * np.uint32(seed)) >> np.uint32(32 - BITS)).astype(np.int32), np.searchsorted(kept, starts)))
    return found


@dataclass(frozen=True)
class QualityModel:
    """Share of each table row in the log-odds of the good label, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def log_odds(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
        for rows, at in feature_rows(data, starts):
            some = np.flatnonzero(at[1:] > at[:-1])
            if len(some):
                total[some] += np.add.reduceat(self.weights[rows], at[some], dtype=np.float64)
                count += np.diff(at)
        return total / np.maximum(count, 1) + self.bias


def train(
    examples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 7
) -> QualityModel:
    """Fit table and softmax layer on (rows, counts, label) examples by stochastic gradient descent."""
    random = np.random.default_rng(seed)
    table = random.normal(0, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    steps = max(1, epochs * len(examples))
    for step in range(epochs * len(examples)):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        rows, counts, label = examples[order[step % len(examples)]]
        share = (counts / max(1, counts.sum())).astype(np.float32)
        average = share @ table[rows]
        odds = layer @ average + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[label] -= 1
        pace = np.float32(rate * (1 - step / steps))
        back = error @ layer
        layer -= pace * np.outer(error, average)
        bias -= pace * np.float32(0.1) * error
        table[rows] -= pace * np.outer(share * np.float32(len(rows) ** 0.5), back)
    return QualityModel((table @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel:
    """Model from at most ``per_label`` labelled documents of each label, those with the smallest hashed ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1);
    rows with another or no label are left out. Only hashed n-gram counts of the chosen
    documents reach the driver. Without examples the model gives 0.5 to every text.
    """
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("quality") == label).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = some if chosen is None else chosen.unionByName(some)
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(part: pa.RecordBatch) -> dict:
        rows, counts = [], []
        for text in part.column(1):
            data = np.frombuffer(str(text).encode(), np.uint8)
            found = np.unique(np.concatenate([r for r, _ in feature_rows(data, np.array([0, len(data)]))]), return_counts=True)
            rows.append(found[0].astype("<i4").tobytes())
            counts.append(np.minimum(found[1], 65535).astype("<u2").tobytes())
        return {"quality": part.column(0), "rows": rows, "counts": counts}

    counted = map_texts(picked, count, "quality long, rows binary, counts binary", "quality", "text")
    examples = [
        (np.frombuffer(r.rows, "<i4"), np.frombuffer(r.counts, "<u2").astype(np.float32), int(r.quality)) for r in sorted(counted.collect())
    ]
    return train(examples) if examples else QualityModel(np.zeros(1 << BITS, np.float32), 0.0)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is of good quality, for every row.

    NULL and empty texts get the model's prior. Repeated rows are kept, an empty table
    gives an empty result, and no other column is read.
    """

    def convert(part: pa.RecordBatch) -> dict:
        odds = model.log_odds(*text_bytes(part.column(1)))
        return {"doc_id": part.column(0), "score": 1 / (1 + np.exp(-np.clip(odds, -500, 500)))}

    return map_texts(docs, convert, "doc_id long, score double", id_col, text_col, SLICE_BYTES)


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: one in five, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents scored by a model trained on the labelled ones that aren't held out."""
    model = fit_quality_model(docs, labels.where(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_quality_scores(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels``."""
    return scored_documents(
        spark.read.parquet(f"{sources_dir}/documents.parquet"), spark.read.parquet(f"{sources_dir}/labels.parquet")
    )
