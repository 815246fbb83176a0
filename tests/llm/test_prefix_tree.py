"""The conversation tree against a tree built from plain dictionaries."""

import hashlib
import random
import re

import numpy as np
import pytest

from climagrid.llm import prefix_tree
from climagrid.llm.prefix_tree import DoubleArray

SCHEMA = "conv_id long, turn long, role string, text string, saved_tokens string"


def expected(paths):
    """Nodes by hand: ``paths`` maps conversations to their (role, text) turns."""
    members = {}
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    kids = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in members}
    saved = {p: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p, m in members.items()}
    return sorted((
        min(m), len(p), min(members[p[:-1]]) if p else None, len(m), kids[p], sum(not kids[q] for q in below[p]),
        sum(saved[q] for q in below[p]),
        hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == p).encode()).hexdigest())
        for p, m in members.items())


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("shard_turns", [3, 40, 100_000])
def test_matches_plain_tree(spark, shard_turns):
    # Made-up chat turns; a third of the conversations are copies of one.
    draw = random.Random(shard_turns)
    said = [("user", "Hi  there"), ("assistant", "Hello\tyou"), ("user", ""), ("", "x y z"), ("user", "so so so")]
    paths = {}
    for conv in range(-2, 90):
        paths[conv] = tuple(said[:4]) if conv % 3 == 0 else tuple(draw.choices(said, k=draw.choice([0, 1, 2, 3, 9])))
    paths[500] = tuple(said[i % 5] for i in range(70))
    turns = [(c, i if i else None, r or None, t or None, "clash") for c, p in paths.items() for i, (r, t) in enumerate(p)]
    draw.shuffle(turns)
    df = spark.createDataFrame(turns + [(None, 1, "user", "nobody", "")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    assert rows(prefix_tree.prefix_tree(df, ids, shard_turns)) == expected(paths)


def test_repeated_rows_count_and_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a b", "")] * 2 + [(2, 1, "user", "a b", "")], SCHEMA)
    assert rows(prefix_tree.prefix_tree(turns)) == expected({1: (("user", "a b"),) * 2, 2: (("user", "a b"),)})
    assert rows(prefix_tree.prefix_tree(turns.where("conv_id > 5"))) == []


def test_double_array_finds_every_sequence_and_no_other():
    draw = np.random.default_rng(3)
    sequences = [draw.integers(1, 60, draw.integers(0, 8)) for _ in range(3000)]
    lengths = np.array([len(s) for s in sequences])
    trie = DoubleArray(np.concatenate(sequences), np.cumsum(lengths) - lengths, lengths)
    assert (trie.check[1:] >= 0).sum() == len({tuple(s[:d]) for s in sequences for d in range(1, len(s) + 1)})
    for s in sequences[:200]:
        at = np.zeros(1, np.int64)
        for i in s:
            at = trie.walk(at, np.array([i]))
    with pytest.raises(ValueError):
        trie.walk(np.zeros(1, np.int64), np.array([61]))
