"""Arrow record batches of texts, cut into slices of bounded size.

A Spark task hands over batches by row count; a batch of long documents can hold
hundreds of megabytes. Operators work on slices of about a megabyte instead, so a
task's memory depends on its longest text, not on how many texts it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8, at[-1] - at[0], at[0]), at - at[0]


def text_slices(batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``slice_bytes`` of text; column 1 is the text, NULL becomes empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(0), pc.fill_null(batch.column(1), ""), *batch.columns[2:]]
        batch = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
        starts = text_bytes(columns[1])[1]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + slice_bytes, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def map_texts(
    docs: DataFrame,
    convert: Callable[[pa.RecordBatch], dict | None],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``convert`` to slices of (id, text) inside the tasks that read them; it returns the new columns."""
    made_as = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, slice_bytes):
            made = convert(part)
            if made is not None:
                columns = [pa.array(made[f.name]).cast(f.type) for f in made_as]
                yield pa.RecordBatch.from_arrays(columns, schema=made_as)

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, schema)
