"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut at two line ends into prefix, middle and suffix, and the three parts are
written in another order, each behind its marker. Texts never move as wholes: every
part travels in pieces of whole lines, keyed by document and output position. One
exchange sorts the pieces of each document into output order, so digests and files
are made from a stream of pieces, however long the text. Sorting the same
partitions again, by original position, gives the text back; that needs no exchange.

Every row is treated on its own, repeated rows and NULL ids too. A NULL text is an empty
one; an empty text, or one that holds a marker, stays as it is. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaystar.llm.textbatches import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, MIDDLE, SUFFIX)  # in the order of the original text
OUTPUT_ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PIECE_BYTES = 1 << 16

_ABOUT = "doc_id long, row long, n long, form string, prefix_chars long, middle_chars long"


def _pieces(part: bytes, line_ends: np.ndarray, at: int) -> Iterator[bytes]:
    """``part``, which starts at byte ``at`` of its text, in pieces of whole lines where lines are short enough."""
    start, end = at, at + len(part)
    while True:
        stop = min(end, start + PIECE_BYTES)
        if stop < end:
            whole = int(line_ends[np.searchsorted(line_ends, stop, "right") - 1])
            stop = whole if start < whole else stop
        yield part[start - at : stop - at]
        if stop == end:
            return
        start = stop


def _characters(part: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))


def rearranged(doc_id: int | None, text: bytes, seed: int, fim_percent: int, spm_percent: int) -> tuple[tuple, list[bytes]]:
    """What is known of one text (lines, form, characters of prefix and middle), and its output in pieces."""
    line_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        line_ends = np.append(line_ends, len(text))
    n = len(line_ends)
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, whether, which = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    line_ends = np.insert(line_ends, 0, 0)
    if not text or any(marker in text for marker in MARKERS) or whether % 100 >= fim_percent:
        return (n, "plain", None, None), list(_pieces(text, line_ends, 0))
    first, second = (int(line_ends[k]) for k in sorted((one % (n + 1), other % (n + 1))))
    form = "spm" if which % 100 < spm_percent else "psm"
    parts = {PREFIX: (text[:first], 0), MIDDLE: (text[first:second], first), SUFFIX: (text[second:], second)}
    pieces = []
    for marker in OUTPUT_ORDER[form]:
        head, *rest = _pieces(parts[marker][0], line_ends, parts[marker][1])
        pieces += [marker + head, *rest]
    return (n, form, _characters(parts[PREFIX][0]), _characters(parts[MIDDLE][0])), pieces


def infilling_pieces(docs: DataFrame, seed: int = 7, fim_percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """The rearranged texts in pieces, each document's in one partition and in output order.

    Columns: ``doc_id``, ``row`` (tells repeated rows apart), ``n`` lines, ``form`` (``psm``,
    ``spm`` or ``plain``), ``prefix_chars`` and ``middle_chars`` (NULL if plain), ``place`` and
    ``piece`` (UTF-8 bytes; a part's first piece starts with its marker). The cuts and the
    form depend on ``seed`` and ``doc_id`` alone.
    """
    schema = f"{_ABOUT}, place int, piece binary"
    made_as = to_arrow_schema(StructType.fromDDL(schema))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for doc_id, text, row in zip(*(column.to_pylist() for column in part.columns)):
                (n, *about), pieces = rearranged(doc_id, text.encode(), seed, fim_percent, spm_percent)
                rows += [(doc_id, row, n, *about, place, piece) for place, piece in enumerate(pieces)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), made_as)], schema=made_as)

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(cut, schema).repartition("doc_id", "row").sortWithinPartitions("doc_id", "row", "place")


def _documents(batches: Iterator[pa.RecordBatch], start: Callable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Feed sorted pieces to one object per document and yield the rows that these return.

    ``start(row)`` opens a document; its ``add(row)`` and ``end()`` return lists of rows.
    """
    now, opened = None, None
    for batch in batches:
        made = []
        for row in batch.to_pylist():
            if opened is None or row["row"] != now:
                made += opened.end() if opened else []
                now, opened = row["row"], start(row)
            made += opened.add(row)
        if made:
            yield pa.RecordBatch.from_pylist(made, schema)
    if opened:
        yield pa.RecordBatch.from_pylist(opened.end(), schema)


class _Whole:
    """Joins the pieces of one document."""

    def __init__(self, row: dict):
        self.about, self.pieces = row, []

    def add(self, row: dict) -> list[dict]:
        self.pieces.append(row["piece"])
        return []

    def end(self) -> list[dict]:
        return [self.about | {"text": b"".join(self.pieces).decode()}]


class _Output:
    """Digests the output of one document and passes its parts on, each with its place in the original."""

    def __init__(self, row: dict):
        self.about, self.digest, self.part = row, sha256(), 0

    def add(self, row: dict) -> list[dict]:
        piece = row["piece"]
        self.digest.update(piece)
        if row["form"] != "plain" and piece[:3] in MARKERS:
            self.part, piece = MARKERS.index(piece[:3]), piece[3:]
        return [row | {"part": self.part, "piece": piece}]

    def end(self) -> list[dict]:
        return [self.about | {"part": -1, "piece": self.digest.digest()}]


class _Restored:
    """Digests the parts of one document in their original order; the output's own digest comes first."""

    def __init__(self, row: dict):
        self.about, self.digest = row | {"output_sha256": row["piece"].hex()}, sha256()

    def add(self, row: dict) -> list[dict]:
        if row["part"] >= 0:
            self.digest.update(row["piece"])
        return []

    def end(self) -> list[dict]:
        return [self.about | {"restored_sha256": self.digest.hexdigest()}]


def _per_document(pieces: DataFrame, start: Callable, schema: str) -> DataFrame:
    made_as = to_arrow_schema(StructType.fromDDL(schema))
    return pieces.mapInArrow(lambda batches: _documents(batches, start, made_as), schema)


def infilling_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole output ``text``, from the pieces of ``infilling_pieces``."""
    return _per_document(pieces, _Whole, f"{_ABOUT}, text string").drop("row")


def infilling_digests(pieces: DataFrame) -> DataFrame:
    """One row per document with the SHA-256 of its output and of the text restored from that output."""
    parts = _per_document(pieces, _Output, f"{_ABOUT}, place int, part int, piece binary")
    original = parts.sortWithinPartitions("doc_id", "row", "part", "place")
    return _per_document(original, _Restored, f"{_ABOUT}, output_sha256 string, restored_sha256 string").drop("row")


def document_infilling(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Cuts, forms and digests of all documents rearranged for infilling."""
    return infilling_digests(infilling_pieces(spark.read.parquet(f"{sources_dir}/documents.parquet")))
