import random
from hashlib import sha256

import pytest

from tidemark.llm import prefix_trie
from tidemark.llm.prefix_trie import build_trie, digest_turns

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(chats):
    """All nodes of ``chats`` (conv_id to a tuple of turns), the plain way."""
    nodes = {talk[:d] for talk in chats.values() for d in range(len(talk) + 1)}
    members = {n: sorted(c for c, talk in chats.items() if talk[:len(n)] == n) for n in nodes}
    out = []
    for n in nodes:
        below = [m for m in nodes if m[:len(n)] == n]
        children = lambda x: sum(len(m) == len(x) + 1 and m[:len(x)] == x for m in below)
        ends = ",".join(str(c) for c in members[n] if chats[c] == n)
        out.append((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), children(n),
                    sum(not children(m) for m in below), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                    sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


@pytest.mark.parametrize("shards, chunk", [(1, 1 << 16), (7, 2), (40, 1)])
def test_equals_plain_trie(spark, monkeypatch, shards, chunk):
    monkeypatch.setattr(prefix_trie, "CHUNK", chunk)
    draw = random.Random(shards)
    # Made-up talks over few words, so that many share an opening; 30 are alike.
    talks = {i: tuple((draw.choice("ua"), draw.choice(["", "é", "yes", "no"])) for _ in range(draw.choice([1, 2, 3, 4, 9]))) for i in range(60)}
    talks |= {100 + i: (("u", "hello"), ("a", "hi")) for i in range(30)}
    rows = [(c, t, role or None, text or None, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows[::-1] + [(None, 0, "u", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    assert rows_of(build_trie(digest_turns(turns), shards)) == plain_trie(talks)


def test_turnless_and_empty(spark):
    chats = digest_turns(spark.createDataFrame([(1, None, None, None), (1, 2, "u", "b")], "conv_id long, turn long, role string, text string"))
    none = chats.selectExpr("conv_id + 1 as conv_id", "slice(turns, 1, 0) as turns").unionByName(chats.selectExpr("0L as conv_id", "null as turns"))
    assert rows_of(build_trie(chats.unionByName(none))) == plain_trie({0: (), 1: (("", ""), ("u", "b")), 2: ()})
    assert build_trie(chats.where("false")).count() == 0
