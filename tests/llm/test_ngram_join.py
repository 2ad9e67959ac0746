"""Similarity components against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from quaystar.llm.ngram_join import similar_documents
from quaystar.llm.words import shingle_sets


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
        sets.append(runs)
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if label[i] != label[j] and a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
                    changed = True
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    return sorted((doc_id, len(s), least[x]) for (doc_id, _), s, x in zip(rows, sets, label))


def made_up_rows(seed):
    """Random texts with chains of edited copies, shared passages, short and odd texts, all made up for the test."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "AB", "ab"]
    passage = rng.choices(vocabulary, k=30)
    texts = [None, "", " \n\t", "one", "One", "one two", "two one", "a b c", "A b\nc", "a b c d e", "a b c d e f g", "x " * 3000]
    for _ in range(14):
        base = rng.choices(vocabulary, k=rng.choice([5, 7, 9, 14, 20, 25, 40, 90, 200]))
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(base))
            for _ in range(rng.choice([0, 1, 1, 2])):
                base = list(base)
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed, words, percent", [(1, 4, 85), (2, 5, 80)])
def test_components_match_all_pairs(spark, seed, words, percent):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, n int")
    got = sorted(map(tuple, similar_documents(docs, words, percent).collect()))
    assert got == brute_force(rows, words, percent)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_text_shorter_than_a_run_has_one_shingle():
    for text in (b"a", b"a b", b"a b c", b"a b c d"):
        assert [len(found) for found in shingle_sets(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 5)] == [1]
