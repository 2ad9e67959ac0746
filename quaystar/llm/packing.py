"""Pack tokenised documents into training sequences of several context sizes.

A document's full windows become sequences of the largest context. What is left of
it is routed to the smallest context that holds it. Windows are packed from the
longest piece down; the gap of each is filled with the longest pieces that fit,
taken from its own and shorter contexts, and closed by cutting one short piece. So
every sequence is full and nothing is padded. Sequences of one context are dealt
to steps of equal token counts.

Packing runs inside the tasks that read the documents, over a bounded pool of
tokens: no shuffle, and a task that is run again gives the same sequences.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.byte_bpe import SPLIT_PATTERN
from quaystar.llm.textbatches import text_slices
from quaystar.llm.tokenpieces import byte_level_encoder, tokenizer_file

CONTEXTS = (256, 512, 1024, 2048)
POOL_TOKENS = 1 << 20
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context long, step_id long"
)


class Packer:
    """Packs the pieces of one task. A piece is (tokens, document number, start in its document)."""

    def __init__(self, contexts: tuple[int, ...], step_tokens: int, first_id: int):
        self.contexts, self.step_tokens, self.first_id = contexts, step_tokens, first_id
        self.pool: list[tuple[int, int, int]] = []
        self.pooled = self.sequences = 0
        self.dealt: dict[int, int] = {}

    def add(self, document: int, tokens: int) -> Iterator[tuple]:
        """Take a document; its full windows come back as sequences at once."""
        longest = self.contexts[-1]
        for start in range(0, tokens - longest + 1, longest):
            yield from self._sequence([(longest, document, start)], longest)
        if rest := tokens % longest:
            insort(self.pool, (rest, document, tokens - rest))
            self.pooled += rest

    def _sequence(self, pieces: list[tuple[int, int, int]], context: int) -> Iterator[tuple]:
        """Rows (document, start, length, sequence, offset, context, step)."""
        before = self.dealt.get(context, 0)
        self.dealt[context] = before + 1
        step = self.first_id + (before * context // self.step_tokens << 12) + context.bit_length()
        sequence, offset = self.first_id + self.sequences, 0
        self.sequences += 1
        for length, document, start in pieces:
            yield document, start, length, sequence, offset, context, step
            offset += length

    def _fill(self, context: int) -> list[tuple[int, int, int]]:
        """Pieces from the pool that fill a window of ``context`` tokens; the pool holds as many."""
        pieces, gap = [], context
        while gap:
            fits = bisect_right(self.pool, (gap, 1 << 62, 0))
            length, document, start = self.pool.pop(max(0, fits - 1))
            if length > gap:
                insort(self.pool, (length - gap, document, start + gap))
                length = gap
            pieces.append((length, document, start))
            gap -= length
        self.pooled -= context
        return pieces

    def pack(self, last: bool) -> Iterator[tuple]:
        """Sequences from the pool, longest pieces first; less than the largest context stays unless ``last``."""
        while self.pooled >= self.contexts[-1] or last and self.pooled >= self.contexts[0]:
            fitting = [c for c in self.contexts if self.pool[-1][0] <= c <= self.pooled]
            context = fitting[0] if fitting else max(c for c in self.contexts if c <= self.pooled)
            yield from self._sequence(self._fill(context), context)
        while last and self.pooled:  # the task's last few tokens: smaller powers of two
            context = 1 << self.pooled.bit_length() - 1
            yield from self._sequence(self._fill(context), context)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in training sequences.

    A document is its text's ids (no special tokens added) followed by ``end_id``.
    Each id lies in exactly one piece; ``start`` counts the document's ids before it,
    ``doc_tokens`` all of them. Pieces of a sequence have gapless ``offset`` from 0 and
    fill its ``context``, a power of two. ``step_id`` groups sequences of one context
    into steps of ``step_tokens``. ``ids`` are little-endian unsigned 32-bit integers.

    NULL and empty texts are the end id alone; repeated rows are packed each; an empty
    table gives no rows; other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    end = end_id.to_bytes(4, "little")
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(definition, SPLIT_PATTERN)
        packer = Packer(contexts, step_tokens, TaskContext.get().partitionId() << 40)
        held: dict[int, tuple] = {}
        count = 0

        def emit(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            made = [
                (held[d][0], start, length, held[d][1][4 * start : 4 * (start + length)], len(held[d][1]) // 4, *rest)
                for d, start, length, *rest in rows
            ]
            if made:
                columns = zip(*made)
                types = [pa.binary() if n == "ids" else pa.int64() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for part in text_slices(batches):
            full = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                held[count] = doc_id, encode(text) + end
                full += packer.add(count, len(held[count][1]) // 4)
                count += 1
            yield from emit(full)
            if packer.pooled >= POOL_TOKENS:
                yield from emit(packer.pack(last=False))
            waiting = {document for _, document, _ in packer.pool}
            held = {d: x for d, x in held.items() if d in waiting}
        yield from emit(packer.pack(last=True))

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, SCHEMA)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` packed with the byte-level vocabulary, token ids reduced to a checksum."""
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id"
    )


def document_packing(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every document packed into sequences of up to 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{sources_dir}/documents.parquet"))
