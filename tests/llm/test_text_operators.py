"""Token operators against the tokenizer libraries, and the other text operators on small made-up rows."""

import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaystar.llm import byte_bpe, chat_template, licences, order_min_hash, packing, quality_classifier, quality_rules, token_counts
from quaystar.llm.tokenpieces import byte_level_encoder, tokenizer_file

TEXTS = [None, "", " ", "a  b\n c", "It's 12 o'clock.\r\n\r\n  <|endoftext|> É中文😀", "word " * 3000, "x" * 5000, "x" * 5000, "tab\tand\x00nul \x1c y"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_byte_bpe_matches_the_library_and_decodes(docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.load_ranks(open(path, "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_and_decode(docs, path).collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_packing_places_every_id_once(docs):
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1).collect()
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context))
    assert set(documents) == set(range(len(TEXTS)))
    for places in (*documents.values(), *sequences.values()):
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:i]) for i in range(len(places))]
        assert sum(p[1] for p in places) == places[0][2]
    assert all(s[0][2] & (s[0][2] - 1) == 0 and s[0][2] <= 2048 for s in sequences.values())


def test_quality_measures_match_plain_counts(spark, docs):
    rows = [(i, t, "en" if i % 2 else None, "s") for i, t in enumerate([*TEXTS, "a b c a b c a b c", "x\nx\n \n \ny # $"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judge(table).collect()}
    for i, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
    assert quality_rules.judge(table.limit(0)).collect() == []


def test_quality_fences_hold_where_most_of_a_source_is_junk(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    junk = " ".join(f"w{i}##" for i in range(60))  # made-up junk
    rows = [(prose, "good")] * 300 + [(junk, "single")] + [(junk, "bad")] * 90 + [(prose, "bad")] * 10
    table = spark.createDataFrame([(i, t, "en", s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge(table).where("kept").collect()} == {i for i, (t, _) in enumerate(rows) if t == prose}


def test_classifier_learns_and_scores_every_row(spark, docs):
    rows = [(i, ("calm river evening " if i % 2 else "BUY### NOW$$$ ") * (5 + i % 7), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality_model(table.drop("quality"), table.where("doc_id < 60").drop("text"))
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(table, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80))
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(docs, model).collect())


def test_fingerprints_follow_content_and_order(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base, base + " end", base[2000:] + base[:2000], "", None, "abc"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [r.f for r in table.orderBy("doc_id").select(order_min_hash.fingerprint("text").alias("f")).collect()]
    assert prints[0] == prints[1] and prints[4] == prints[5]
    pairs = spark.createDataFrame([(prints[0], p) for p in prints], "a string, b string")
    same, again, near, moved, empty, _, short = [r[0] for r in pairs.select(order_min_hash.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == again == 1 and near > 0.8 and moved < near and empty == short == 0


def test_fingerprints_of_near_copies_agree_at_any_length():
    for size in (1040, 4110):
        text = " ".join(f"word{i * i % 9973}" for i in range(800))[:size].encode()
        whole, cut = order_min_hash.signature(text), order_min_hash.signature(text[: size - 30])
        digits = order_min_hash.DIGITS
        same = sum(whole[i : i + digits] == cut[i : i + digits] for i in range(0, len(whole), digits))
        assert same > 0.8 * order_min_hash.HASHES


def test_conversations_read_back(spark):
    # Made-up turns that imitate the marks between turns.
    said = [(1, 0, "user", "### x: </turn>\n\\"), (1, 1, "assistant", "\\### Assistant: </turn> ok"), (2, 0, None, None), (1, 2, "a:b", "<")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_template.format_conversations(turns).collect()}
    assert chat_template.read_turns(got[1].formatted) == [(r or "", t or "") for c, _, r, t in sorted(said[:2] + said[3:])]
    assert [chat_template.unescape(got[1].formatted[s.start : s.end]) for s in got[1].learned] == [said[1][3]]
    assert got[2].n_turns == 1 and got[2].learned == []
    with pytest.raises(chat_template.TemplateError):
        chat_template.compile_template("{{ x | eval }}")


def test_licence_lines(spark):
    texts = ["prose\nReleased under the MIT License.\nmore", "licensed under the  APACHE license version 2.0", "the license was under the table", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(m.licence, m.line) for m in r.licences] for r in licences.scan_licences(table).collect()}
    assert got == {0: [("MIT", 2)], 1: [("Apache-2.0", 1)], 2: [], 3: [], 4: []}


def test_licences_in_long_and_wrapped_text(spark):
    mit = next(text for name, text in licences.TEMPLATES if name == "MIT" and "sublicense" in text)
    gpl = next(text for name, text in licences.TEMPLATES if name == "GPL-2.0-or-later")
    texts = ["prose\n" + textwrap.fill(mit, 60), "The tool was written in spring. Released under the MIT License. It sorts letters by colour.", "// " + textwrap.fill(gpl, 50).replace("\n", "\n// ")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {(m.licence, m.line) for m in r.licences} for r in licences.scan_licences(table).collect()}
    assert got == {0: {("MIT", 2)}, 1: {("MIT", 1)}, 2: {("GPL-2.0-or-later", 1)}}


def test_faster_encoder_gives_the_same_ids():
    from tokenizers import Tokenizer

    definition = Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8")
    encode = byte_level_encoder(definition, byte_bpe.SPLIT_PATTERN)
    library = Tokenizer.from_str(definition)
    texts = ["", " ", "It's 42 € \n\n\tné  ", "a<|endoftext|> b", "\u0085x  \U0001f600\U0001f600", " " * 300_000 + "end"]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
