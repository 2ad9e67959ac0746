"""Infilling against a plain version that holds whole texts; all rows are made up."""

import re
from hashlib import sha256

from quaystar.llm import fill_in_middle as fim

TEXTS = [None, "", "one line", "a\nb\nc\nd\n", "\n\n\n", "é😀\nzwei\ndrei", "holds <S> itself\nx", "long\n" * 40_000, "x" * 200_000 + "\ny", "a\nb\nc\nd\n"]


def plain(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    drawn = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 5) for i, t in rows], "doc_id long, text string, piece string, row int")


def test_texts_and_digests_match_a_plain_version(spark):
    rows = [*enumerate(TEXTS), (None, "no\nid"), (None, "no\nid"), (3, "a\nb\nc\nd\n"), (3, "other\ntext")]
    pieces = fim.infilling_pieces(table(spark, rows))
    expected = sorted(((i, *plain(i, t)) for i, t in rows), key=str)
    assert sorted(((r.doc_id, r.n, r.form, r.text) for r in fim.infilling_texts(pieces).collect()), key=str) == expected
    digest = lambda text: sha256((text or "").encode()).hexdigest()
    got = fim.infilling_digests(pieces).collect()
    assert sorted(((r.doc_id, r.output_sha256, r.restored_sha256) for r in got), key=str) == sorted(
        ((i, digest(plain(i, t)[2]), digest(t)) for i, t in rows), key=str
    )
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_rows_and_no_rearranging(spark):
    assert fim.infilling_digests(fim.infilling_pieces(table(spark, []))).collect() == []
    kept = fim.infilling_texts(fim.infilling_pieces(table(spark, enumerate(TEXTS)), fim_percent=0)).collect()
    assert {r.doc_id: r.text for r in kept} == {i: t or "" for i, t in enumerate(TEXTS)}
