"""Suffix order and removed passages against plain comparisons."""

import random

import numpy as np
from pyspark.sql import functions as F

from quaystar.llm.suffix_dedup import _repeated_bits, _segments, remove_repeats, suffix_order


def test_suffix_order():
    rng = random.Random(5)
    for _ in range(60):
        texts = [bytes(rng.choices(b"ab\x00c", k=rng.randint(1, 70))) for _ in range(rng.randint(1, 12))]
        text = b"".join(texts)
        left = np.concatenate([np.arange(len(t), 0, -1) for t in texts])
        order = suffix_order(np.frombuffer(text, np.uint8), left)
        assert sorted(order) == list(range(len(text)))
        suffixes = [text[i : i + left[i]] for i in order]
        assert suffixes == sorted(suffixes)


def brute_force(rows, length):
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            first[raw[i : i + length]] = min(doc_id, first.get(raw[i : i + length], doc_id))
    result = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if first[raw[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((doc_id, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(result)


def test_removed_passages_match_plain_comparison(spark):
    rng = random.Random(11)
    words = ["été", "a", "the", "Straße", "x" * 9, "of", "\n", "\x00", "中文"]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(6)] + ["z" * 300, "ab" * 90]
    texts = [None, "", "short", "z" * 49, "z" * 50, "z" * 51]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 5))]
        text = " ".join(parts)
        texts.append(text[rng.randint(0, 20) :])
    texts += texts[-5:]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    got = sorted((*r[:4], bytes(r[4])) for r in remove_repeats(docs).collect())
    assert got == brute_force(rows, 50)


def test_passage_in_very_many_surroundings_is_spread(spark):
    rng = random.Random(3)
    passage = "the harbour lay quiet under the evening light and no boat came in before the morning"
    rows = [(i, f"{rng.getrandbits(200):x} {passage} {rng.getrandbits(200):x}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    groups = _segments(docs, 50)[0].groupBy("piece").agg(F.countDistinct("segment").alias("segments"))
    assert groups.agg(F.max("segments")).first()[0] < 10_000
    got = sorted((*r[:4], bytes(r[4])) for r in remove_repeats(docs).collect())
    assert got == brute_force(rows, 50)


def test_rows_without_id_stay_whole(spark):
    passage = "a lamp burned in the window of the lock keeper's house all through the night"
    docs = spark.createDataFrame([(None, passage), (None, passage), (4, "x " + passage), (5, passage + "é")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.kept) for r in remove_repeats(docs, as_text=True).collect()))
    assert got == [(0, passage), (0, passage), (4, "x " + passage), (5, "é")]


def test_pieces_at_both_ends_and_between_repeats(spark):
    rng = random.Random(23)
    core = bytes(rng.choices(range(97, 123), k=50)).decode()  # one string of exactly the shortest length
    texts = [f"{rng.getrandbits(160):x}{core}{rng.getrandbits(160):x}" for _ in range(40)]
    texts += [f"{rng.getrandbits(160):x}{core[:49]}{rng.getrandbits(160):x}" for _ in range(9)]
    period = core[:20] * 12  # its pieces occur many times in one run
    texts += [f"{rng.getrandbits(rng.randint(1, 90)):x}{period[rng.randint(0, 90):rng.randint(120, 240)]}" for _ in range(40)]
    for _ in range(60):
        shared = "".join(rng.choices("abcdefgh", k=rng.randint(48, 56)))
        texts += [f"{rng.getrandbits(80):x}{shared}{rng.getrandbits(80):x}" for _ in range(2)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = sorted((*r[:4], bytes(r[4])) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == brute_force(rows, 50)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bits_tell_which_pieces_repeat(spark):
    pieces = [0, 1, 7, 8, 32767, 32768, 70_000, (1 << 40) - 1]
    bits = np.unpackbits(_repeated_bits(spark.createDataFrame([(p,) for p in pieces], "piece long")), bitorder="little")
    assert sorted(np.flatnonzero(bits)) == sorted({p % len(bits) for p in pieces})
