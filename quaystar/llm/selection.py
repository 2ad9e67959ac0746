"""Join documents with rows about some of them, without moving texts where those rows are few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def join_on_id(docs: DataFrame, about: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` joined with ``about`` on ``doc_id``.

    ``about`` is counted first: up to ``BROADCAST_ROWS`` rows are broadcast to the scan of
    the texts, more are joined by a shuffle.
    """
    about = about.checkpoint()
    return docs.join(F.broadcast(about) if about.count() <= BROADCAST_ROWS else about, "doc_id", how)
