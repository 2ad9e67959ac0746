"""Remove passages that repeat across documents, found by sorting suffixes.

A byte is removed when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Equal strings become neighbours once all suffixes are
sorted. The sorting follows the difference-cover method: suffixes at two of three
positions are named by the rank of their first bytes, triples of names are sorted
and named again until they cover the longest text, the remaining suffixes are
sorted by one byte and the name after it, and both orders are merged.

Only suffixes that share their first bytes need to meet. So each string is assigned
to the smallest hash among the 16-byte pieces inside it, which equal strings have
in common. Two exchanges of hashes leave out strings that can't repeat: those whose
piece occurs in one document only, and those whose piece never occurs twice with the
same 17 bytes before it or after it, as one side of every repeated string must. The
others travel as short text segments, most equal ones merged, to the task that sorts
the suffixes of that piece. Where all segments of a piece are equal, as inside a copied
passage, a hash tells as much, and no text is sent. Where a piece has thousands of different segments,
as at the edges of a passage that very many documents share, each string travels
by itself, assigned to its own hash, so no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.llm.textbatches import map_texts, text_bytes, text_slices
from quaystar.workspace import stored

PIECE = 16
#: Strings per segment at most, so one 64-bit mask tells which are removed.
SEGMENT = 63
SLICE_BYTES = 1 << 18
#: Bits at most (32 MB) in each of the three tables that tell the tasks which hashes repeat. Where more repeat than they can tell
#: apart, more segments travel; the result is the same.
MOST_BITS = 1 << 28
BITS_PER_ROW = 1 << 15
#: Bytes of segments whose suffixes are sorted together, unless one piece has more; small sorts stay in the processor's cache.
SORTED_AT_ONCE = 60_000
#: A segment's hash counts by its lowest set bit. A piece for which all of these bits were seen has some
#: thousands of different segments. Most segments count as 0, which takes little room.
MANY = 0b1111_1110_0000
#: Segments that a task remembers having sent, so it doesn't send their copies.
REMEMBERED = 1 << 19


class Runs(NamedTuple):
    """Runs of strings that share their smallest piece, in a slice of texts."""

    #: Full hash of the piece.
    least: np.ndarray
    #: Number of the text in the slice.
    text: np.ndarray
    #: Where the first string starts in the slice.
    first: np.ndarray
    #: Number of strings.
    size: np.ndarray

    @property
    def piece(self) -> np.ndarray:
        return _key(self.least)

    def where(self, kept: np.ndarray) -> Runs:
        return Runs(*(column[kept] for column in self))


def _key(hashes: np.ndarray) -> np.ndarray:
    """The upper 40 bits of hashes, which exchanges compress better than 64."""
    return (hashes >> np.uint64(24)).astype(np.int64)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the piece at each position."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64)
    hashes = (words[:-8] ^ (words[8:] * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def _runs(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, length: int) -> Runs:
    """All runs of strings of ``length`` bytes in a slice that is at least as long, from the hashes of its pieces."""
    count = len(data) - length + 1
    span, wide, least = length - PIECE + 1, 1, hashes
    while 2 * wide <= span:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    if wide < span:
        least = np.minimum(least[: wide - span], least[span - wide :])
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    inside = text[:count] == text[length - 1 :]
    change = np.r_[True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (text[1:count] != text[: count - 1])]
    first = np.flatnonzero(change)
    size = np.diff(np.r_[first, count])
    most = min(SEGMENT, span)  # the first and last string of a run then hold all places of its piece
    parts = -(-size // most)
    if parts.max() > 1:  # long runs, as in a repeated character, are cut
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        size = np.minimum(np.repeat(size, parts) - within * most, most)
        first = np.repeat(first, parts) + within * most
    return Runs(least[first], text[first], first, size).where(inside[first])


def _hashes(data: np.ndarray, starts: np.ndarray, length: int, seed: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``starts``, continued from ``seed``."""
    words = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))
    hashes = np.zeros(len(starts), np.uint64) if seed is None else seed
    for offset in (*range(0, length - 7, 8), length - 8):
        hashes = (hashes ^ words[starts + offset]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def _digests(data: np.ndarray, runs: Runs, length: int) -> np.ndarray:
    """Hash of each run's whole segment; its first and last string cover it."""
    seed = _hashes(data, runs.first, length) + runs.size.astype(np.uint64)
    return _hashes(data, runs.first + runs.size - 1, length, seed)


def _sides(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, runs: Runs, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each run's piece with the bytes before it, and with those after it, at all its places: number of the run and hash.

    A string leaves ``length - PIECE`` bytes around its piece, so at least half of them on one side.
    """
    beside, span = (length - PIECE + 1) // 2, length - PIECE + 1
    windows = sliding_window_view(hashes, span)
    run, place = np.nonzero(windows[runs.first] == runs.least[:, None])
    last = runs.first + runs.size - 1
    again, later = np.nonzero(windows[last] == runs.least[:, None])
    new = later + runs.size[again] > span  # not in the first string
    run, place = np.r_[run, again[new]], np.r_[runs.first[run] + place, last[again[new]] + later[new]]
    text = runs.text[run]
    before, after = place - beside >= starts[text], place + PIECE + beside <= starts[text + 1]
    at = np.r_[place[before] - beside, place[after]]
    return np.r_[run[before], run[after]], _key(_hashes(data, at, PIECE + beside))


def _sorted(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of keys of so many bits, and their names from 1 in that order, equal ones alike."""
    size = len(key)
    low = max(1, size.bit_length())
    if bits + low <= 64:  # key and place fit in one number, which sorts faster than an index
        both = np.sort(key.astype(np.uint64) << np.uint64(low) | np.arange(size, dtype=np.uint64))
        order, key = (both & np.uint64((1 << low) - 1)).astype(np.int64), both >> np.uint64(low)
    else:
        order = np.argsort(key, kind="stable")
        key = key[order]
    name = np.empty(size, np.int64)
    name[order] = np.cumsum(np.r_[True, key[1:] != key[:-1]][:size])
    return order, name


def _triples(*names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and names of triples of names."""
    width = int(max(n.max(initial=0) for n in names)).bit_length()
    first, second, third = (n.astype(np.uint64) for n in names)
    shift = np.uint64(width)
    if 3 * width <= 63:
        return _sorted((first << shift | second) << shift | third, 3 * width)
    pair = _sorted(first << shift | second, 2 * width)[1].astype(np.uint64)
    return _sorted(pair << shift | third, int(pair.max(initial=0)).bit_length() + width)


def suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All positions of ``text`` (UTF-8) in the order of their suffixes; ``left`` counts the bytes up to the end of each suffix."""
    text = text + np.uint8(1)  # 0 then stands for the end; UTF-8 has no byte 255
    size, longest = len(text), int(left.max(initial=0))
    padded = np.r_[text, np.zeros(8, np.uint8)]
    word = np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64)
    beyond = (8 - np.minimum(left, 6)).astype(np.uint64) * np.uint64(8)
    word = word >> beyond << beyond >> np.uint64(16)  # six bytes; those after the end of a suffix are 0
    at = np.arange(size)
    sampled = np.flatnonzero(at % 3)
    name = np.zeros(size + 1, np.int64)

    def after(places: np.ndarray, step: int) -> np.ndarray:
        return name[np.where(left[places] > step, places + step, size)]

    order, name[sampled] = _sorted(word[sampled], 48)
    covered = 6
    while covered < longest:
        step = covered // 3 * 3  # a multiple of three leads from a sampled position to another
        order, name[sampled] = _triples(name[sampled], after(sampled, step), after(sampled, 2 * step))
        covered += 2 * step
    by_name = sampled[order]
    rest = at[::3]
    rest = rest[_triples(text[rest], np.zeros(len(rest), np.int64), after(rest, 1))[0]]
    rest_key = text[rest].astype(np.int64) << 32 | after(rest, 1)
    second = lambda places: np.where(left[places] > 1, padded[places + 1], 0).astype(np.int64)
    ones, twos = by_name[by_name % 3 == 1], by_name[by_name % 3 == 2]
    before = np.searchsorted(text[ones].astype(np.int64) << 32 | after(ones, 1), rest_key)
    two_key = lambda places: text[places].astype(np.int64) << 40 | second(places) << 32 | after(places, 2)
    before += np.searchsorted(two_key(twos), two_key(rest))
    merged = np.full(size, -1)
    merged[before + np.arange(len(rest))] = rest
    merged[merged < 0] = by_name
    return merged


def _repeated(segments: list[bytes], owners: np.ndarray, length: int) -> np.ndarray:
    """Mask per segment of its strings that also start in a segment with a smaller owner."""
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    text = np.frombuffer(b"".join(segments), np.uint8)
    ends = np.cumsum(sizes)
    segment = np.repeat(np.arange(len(segments)), sizes)
    left = ends[segment] - np.arange(len(text))
    order = suffix_order(text, left)
    order = order[left[order] >= length]  # positions where a whole string starts
    word = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.ones(len(order) - 1, bool)
    for offset in (*range(0, length - 7, 8), length - 8):
        here = word[order + offset]
        same &= here[1:] == here[:-1]
    group = np.flatnonzero(np.r_[True, ~same])
    owner = owners[segment[order]]
    least = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.r_[group, len(order)]))
    again = order[least < owner]
    masks = np.zeros(len(segments), np.int64)
    np.bitwise_or.at(masks, segment[again], np.int64(1) << (again - (ends - sizes)[segment[again]]))
    return masks


def _repeated_bits(pieces: DataFrame) -> np.ndarray:
    """Bits, set where the last digits of a ``piece`` stand; about 32 for each piece, as far as ``MOST_BITS`` allows."""
    size = min(MOST_BITS, max(BITS_PER_ROW, 1 << (32 * pieces.count()).bit_length()))
    bit = F.col("piece").bitwiseAND(F.lit(size - 1)) + 1  # Spark counts bits from 1
    rows = pieces.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((size // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for batch in rows.toArrow().to_batches():
        for row, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            bits[row - 1] = np.frombuffer(part.as_buffer(), np.uint8)
    return bits.ravel()


def _once_per_text(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by text and key, and where each pair begins in it."""
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    return order, np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])][: len(key)])


def _has(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key & (8 * len(bits) - 1)
    return bits[bit >> 3] >> (bit & 7) & 1 == 1


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written and read back. The files of their exchanges are removed at once instead of some time later."""
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return stored(rows, name)
    finally:
        conf.set(setting, before)


def _segments(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Segments of text around pieces that may repeat: (``piece``, ``digest``, ``doc_id``, ``segment``) and (``digest``, ``doc_id``, ``place``).

    ``place`` holds the segment's first byte in its text, times 64, plus its number of strings.
    The first table lacks most copies of a segment, but never the one with the smallest document.
    Its ``segment`` is NULL where all segments of the piece are equal; ``piece`` is then the digest.
    Some segments that repeat nowhere may be among them.
    """
    context = docs.sparkSession.sparkContext

    def pieces(part: pa.RecordBatch) -> dict | None:
        data, starts = text_bytes(part.column(1))
        if len(data) < length:
            return None
        runs = _runs(data, starts, _piece_hashes(data), length)
        order, begin = _once_per_text(runs.text, runs.piece)
        if not len(begin):
            return None
        digests = _key(_digests(data, runs, length))[order]
        least, greatest = np.minimum.reduceat(digests, begin), np.maximum.reduceat(digests, begin)
        variety = np.bitwise_or.reduceat(digests & -digests & MANY, begin)
        return {"piece": runs.piece[order][begin], "least": least, "greatest": greatest, "variety": variety}

    rows = map_texts(docs, pieces, "piece long, least long, greatest long, variety long", slice_bytes=SLICE_BYTES)
    counted = rows.groupBy("piece").agg(
        F.count("*").alias("texts"), F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.bit_or("variety").alias("variety")
    )
    shared = counted.where("texts > 1")  # a text gives each of its pieces once
    shared = _written(shared.select("piece", F.expr("least < greatest").alias("differs"), (F.col("variety") == MANY).alias("many")), "repeated-pieces")
    known = context.broadcast(_repeated_bits(shared.select("piece")))
    differing = context.broadcast(_repeated_bits(shared.where("differs").select("piece")))
    varied = context.broadcast(np.sort(shared.where("many").select("piece").toArrow().column(0).to_numpy()))

    def sides(part: pa.RecordBatch) -> dict | None:
        data, starts = text_bytes(part.column(1))
        if len(data) < length:
            return None
        hashes = _piece_hashes(data)
        runs = _runs(data, starts, hashes, length)
        runs = runs.where(_has(known.value, runs.piece))
        run, side = _sides(data, starts, hashes, runs, length)
        order, begin = _once_per_text(runs.text[run], side)
        return {"piece": side[order][begin]}

    rows = map_texts(docs, sides, "piece long", slice_bytes=SLICE_BYTES)
    repeated = _written(rows.groupBy("piece").count().where("count > 1").select("piece"), "repeated-sides")
    extended = context.broadcast(_repeated_bits(repeated))

    def repeated_runs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Runs, np.ndarray, np.ndarray]:
        """Bytes, starts of texts, runs that may repeat, the keys that bring their segments together, and whether those differ."""
        data, starts = text_bytes(part.column(1))
        hashes = _piece_hashes(data)
        runs = _runs(data, starts, hashes, length)
        runs = runs.where(_has(known.value, runs.piece))
        run, side = _sides(data, starts, hashes, runs, length)
        kept = np.zeros(len(runs.first), bool)
        kept[run[_has(extended.value, side)]] = True
        runs = runs.where(kept)
        key = runs.piece
        differs, many = _has(differing.value, key), np.isin(key, varied.value)
        if many.any():
            alone, runs = runs.where(many), runs.where(~many)
            count = alone.size
            single = np.repeat(alone.first - np.cumsum(count) + count, count) + np.arange(count.sum())
            key = np.r_[key[~many], _key(_hashes(data, single, length))]
            alone = Runs(np.repeat(alone.least, count), np.repeat(alone.text, count), single, np.ones_like(single))
            runs = Runs(*map(np.concatenate, zip(runs, alone)))
            differs = np.r_[differs[~many], np.ones(len(single), bool)]
        return data, starts, runs, key, differs

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, sent_owner = np.zeros(REMEMBERED, np.int64), np.full(REMEMBERED, np.iinfo(np.int64).max)
        for part in text_slices(batches, SLICE_BYTES):
            if len(text_bytes(part.column(1))[0]) < length:
                continue
            data, _, runs, key, differs = repeated_runs(part)
            digest, owner = _digests(data, runs, length).view(np.int64), part.column(0).to_numpy()[runs.text]
            order = np.lexsort((owner, digest))
            order = order[np.r_[True, digest[order][1:] != digest[order][:-1]][: len(order)]]
            slot = digest[order] & (REMEMBERED - 1)
            new = (sent[slot] != digest[order]) | (sent_owner[slot] > owner[order])
            order, slot = order[new], slot[new]
            _, last = np.unique(slot, return_index=True)  # one entry a slot, so that both columns agree
            sent[slot[last]], sent_owner[slot[last]] = digest[order[last]], owner[order[last]]
            raw = data.tobytes()
            ends = runs.first + runs.size + length - 1
            segments = [raw[a:b] if told else None for a, b, told in zip(*(x[order].tolist() for x in (runs.first, ends, differs)))]
            key = np.where(differs, key, digest)
            columns = [pa.array(key[order]), pa.array(digest[order]), pa.array(owner[order], pa.int64()), pa.array(segments, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["piece", "digest", "doc_id", "segment"])

    def places(part: pa.RecordBatch) -> dict | None:
        if len(text_bytes(part.column(1))[0]) < length:
            return None
        data, starts, runs, *_ = repeated_runs(part)
        place = (runs.first - starts[runs.text]) << 6 | runs.size
        return {"digest": _digests(data, runs, length).view(np.int64), "doc_id": part.column(0).to_numpy()[runs.text], "place": place}

    texts = docs.select("doc_id", "text").mapInArrow(cut, "piece long, digest long, doc_id long, segment binary")
    return texts, map_texts(docs, places, "digest long, doc_id long, place long", slice_bytes=SLICE_BYTES)


def _first_of_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of neighbouring rows with the same digest (column 1)."""
    last = None
    for batch in batches:
        if batch.num_rows:
            digest = batch.column(1).to_numpy()
            yield batch.filter(pa.array(np.r_[last is None or digest[0] != last, digest[1:] != digest[:-1]]))
            last = digest[-1]


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``place`` of a segment and ``mask`` of its strings that a smaller document has.

    A task seldom sends a segment twice, so a passage that very many documents share reaches
    the task of its piece a few times from each task that read it. Segments are found
    a second time for the join with their masks, which takes less than storing them.
    """
    texts, places = _segments(docs, length)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def found() -> pa.RecordBatch:
            _, digests, owners, texts = zip(*held)
            return masks_of(digests, owners, _repeated(list(texts), np.array(owners, np.int64), length))

        def masks_of(*columns: Iterable) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["digest", "owner", "mask"])

        for batch in _first_of_equal(batches):
            told = batch.column(3).is_valid()
            equal, batch = batch.filter(pc.invert(told)), batch.filter(told)
            if equal.num_rows:
                yield masks_of(equal.column(1), equal.column(2), np.zeros(equal.num_rows, np.int64))
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SORTED_AT_ONCE and row[0] != last:
                    yield found()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]), row[0]
        if held:
            yield found()

    ordered = texts.repartition("piece").sortWithinPartitions("piece", "digest", "doc_id")
    masks = ordered.mapInArrow(sort, "digest long, owner long, mask long")
    mask = F.when(F.col("doc_id") == F.col("owner"), F.col("mask")).otherwise(F.lit(-1))
    return places.join(masks, "digest").select("doc_id", "place", mask.alias("mask")).where("mask <> 0")


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay) of every row.

    Texts are UTF-8 bytes, and matches never cross documents. All strings of ``length``
    bytes (24 or more) are judged on the input: overlapping ones count, and the document
    with the smallest id keeps its own. ``n_spans`` counts maximal removed runs. A NULL text is empty.
    Rows that repeat an id must repeat its text; they are treated alike. Rows without an id keep
    their whole text and remove nothing elsewhere. Other columns are ignored. With ``as_text``,
    ``kept`` is a string, without the bytes that a cut left of a character.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_strings(docs.where("doc_id IS NOT NULL"), length).groupBy("doc_id").agg(F.collect_set(F.struct("place", "mask")).alias("spans"))
    spans = _written(spans, "repeated-strings")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept " + ("string" if as_text else "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE_BYTES):
            rows = []
            for doc_id, text, spans in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                raw = str(text).encode()
                if not spans.is_valid:
                    rows.append((doc_id, len(raw), 0, 0, raw))
                    continue
                place, mask = (x.to_numpy() for x in spans.values.flatten())
                start, size = place >> 6, place & 63
                bit = np.arange(SEGMENT)
                hit = (bit < size[:, None]) & (mask[:, None] >> bit & 1 == 1)
                at = (start[:, None] + bit)[hit]
                edge = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                data = np.frombuffer(raw, np.uint8)
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(raw), int(gone.sum()), runs, data[~gone].tobytes()))
            *numbers, kept = zip(*rows)
            if as_text:
                kept = [raw.decode("utf-8", "ignore") for raw in kept]
            columns = [*(pa.array(c, pa.int64()) for c in numbers), pa.array(kept, pa.string() if as_text else pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def document_repeats_removed(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{sources_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
