"""Byte-level BPE encoding and decoding with numpy matrices.

Pieces of equal length form one matrix of token ids. In each round every row
merges its leftmost pair of lowest rank; pair ranks come from a hash table held in
arrays. All rows of a matrix stay equally long, so a merge drops one column, and
rows with nothing left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.textbatches import map_texts
from quaystar.llm.tokenpieces import PieceCache, tokenizer_file

#: How a text is split before merging; no token crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = np.iinfo(np.int64).max
LONGEST_ROW = 64


class ByteBPE:
    """Encoder and decoder over a table of token bytes and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.shift = int(max(ranks.values())).bit_length()
        self.pairs = {
            ranks[token[:i]] << self.shift | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.bits = len(self.pairs).bit_length() + 2
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_MERGE, np.int64)
        left, rank = np.array(list(self.pairs), np.int64), np.array(list(self.pairs.values()), np.int64)
        slot = self._slot(left)
        while len(left):  # keys that find their slot taken try the next one
            free = np.flatnonzero(self.keys[slot] == -1)
            placed = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[placed]], self.values[slot[placed]] = left[placed], rank[placed]
            rest = np.ones(len(left), bool)
            rest[placed] = False
            left, rank, slot = left[rest], rank[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, ``NO_MERGE`` where the two don't merge."""
        keys = (left << self.shift | right).ravel()
        slot = self._slot(keys)
        ranks = np.where(self.keys[slot] == keys, self.values[slot], NO_MERGE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            at = slot[open_]
            hit = self.keys[at] == keys[open_]
            ranks[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] != -1)]
        return ranks.reshape(left.shape)

    def _merge_rows(self, ids: np.ndarray, rows: np.ndarray, out: list) -> None:
        """Merge all rows of one matrix; ``out[rows[i]]`` gets the ids of row i."""
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            if not ranks.shape[1]:
                done = np.ones(len(ids), bool)
            else:
                at = ranks.argmin(1)
                best = ranks[np.arange(len(ids)), at]
                done = best == NO_MERGE
            for row, found in zip(rows[done], ids[done].astype("<u4")):
                out[row] = found.tobytes()
            going = np.flatnonzero(~done)
            if not len(going):
                return
            ids, ranks, rows, at, best = ids[going], ranks[going], rows[going], at[going], best[going]
            every, columns = np.arange(len(ids)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[every, at] = best
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pair_ranks(ids[before, at[before] - 1], best[before])
            after = np.flatnonzero(at < ids.shape[1] - 1)
            ranks[after, at[after]] = self.pair_ranks(best[after], ids[after, at[after] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece, with a heap of pairs over linked positions."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i, j: self.pairs.get(ids[i] << self.shift | ids[j]) if j < len(ids) else None
        heap = [(r, i, i + 1) for i in range(len(ids) - 1) if (r := rank(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            best, i, j = heapq.heappop(heap)
            if ids[i] is None or after[i] != j or ids[j] is None or rank(i, j) != best:
                continue
            ids[i], ids[j], after[i] = best, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and (r := rank(a, b)) is not None:
                    heapq.heappush(heap, (r, a, b))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out: list = [b""] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            size = lengths[rows[0]] if len(rows) else 0
            if size > LONGEST_ROW:
                for row in rows:
                    out[row] = self._merge_long(pieces[row])
            elif size:
                flat = np.frombuffer(b"".join([pieces[r] for r in rows]), np.uint8)
                self._merge_rows(self.byte_ids[flat].reshape(len(rows), size), rows, out)
        return out

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the tokens in ``ids``, joined."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_ranks(table: bytes) -> dict[bytes, int]:
    """Ranks by token bytes, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in table.splitlines() if line)}


_loaded: dict[tuple[int, str], tuple[ByteBPE, PieceCache]] = {}


def _coder(table: bytes, pattern: str) -> tuple[ByteBPE, PieceCache]:
    key = (hash(table), pattern)
    if key not in _loaded:
        bpe, split = ByteBPE(load_ranks(table)), regex.compile(pattern)

        def encode(chunks: list[str]) -> list[bytes]:
            split_up = [[m.encode() for m in split.findall(chunk)] for chunk in chunks]
            distinct = list(set().union(*split_up))
            ids = dict(zip(distinct, bpe.encode_pieces(distinct)))
            return [b"".join([ids[m] for m in matches]) for matches in split_up]

        _loaded[key] = bpe, PieceCache(encode)
    return _loaded[key]


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (bytes of those ids) of every text.

    Special strings are ordinary text. A NULL or empty text has no ids and decodes to
    nothing. Repeated rows are kept, an empty table gives an empty result, and other
    columns are ignored. No shuffle; memory follows the longest text.
    """
    table = Path(ranks_path).read_bytes()

    def convert(part: pa.RecordBatch) -> dict:
        bpe, cache = _coder(table, pattern)
        ids = [b"".join(found) for found in cache(part.column(1).to_pylist())]
        return {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(bpe.decode, ids), pa.binary())}

    return map_texts(docs, convert, "doc_id long, ids binary, decoded binary", id_col, text_col)


def document_bpe_round_trip(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = spark.read.parquet(f"{sources_dir}/documents.parquet")
    coded = encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
