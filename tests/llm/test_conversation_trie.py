"""The prefix trie against a dictionary of all openings; all turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

from quaystar.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key int"


def openings(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(set), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]].add(opening)
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] += not children[opening]
        if opening:
            saved[opening] += (len(members[opening]) - 1) * len(opening[-1][1].encode())
            leaves[opening[:-1]] += leaves[opening]
            saved[opening[:-1]] += saved[opening]
    return sorted(
        (
            min(ids), len(opening), min(members[opening[:-1]]) if opening else -1, len(ids), len(children[opening]), leaves[opening], saved[opening],
            sha256(",".join(str(i) for i in sorted(ids) if conversations[i] == opening).encode()).hexdigest(),
        )
        for opening, ids in members.items()
    )


def found(trie):
    return sorted(tuple(-1 if value is None else value for value in row) for row in trie.collect())


def test_trie_matches_all_openings(spark):
    draw = random.Random(5)
    said = [("user", "hé"), ("assistant", "ok"), ("user", ""), ("", "x" * 30)]
    conversations = {i: tuple(draw.choice(said[: 1 + i % 4]) for _ in range(draw.randrange(1, 12))) for i in range(150)}
    conversations |= {i: (said[0],) * (i - 199) for i in range(200, 240)}  # each is the opening of the next
    conversations |= {i: tuple(said * 20) for i in range(300, 400)}  # equal and long
    rows = [(c, None if k == 0 else k, r or None, t or None, "clash", 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turnless = spark.createDataFrame([(i,) for i in [*conversations, -3, None]], "conv_id long")
    trie = conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "no id", "", 1)], SCHEMA), turnless)
    assert found(trie) == openings(conversations | {-3: ()})


def test_few_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found(conversation_trie(none)) == []
    assert found(conversation_trie(none, spark.createDataFrame([(4,)], "conv_id long"))) == openings({4: ()})
    twice = spark.createDataFrame([(4, 1, "user", "a", "", 1)] * 2, SCHEMA)
    assert found(conversation_trie(twice)) == openings({4: (("user", "a"),) * 2})
