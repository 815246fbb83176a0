"""The tree of conversations by shared openings, built as double-array tries over shards."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.session import ship_package

#: A shard holds whole conversations with about this many turns together.
SHARD_TURNS = 131_072
#: Conversations that end at a node shared by shards are passed on in lists of at most this many.
ENDS = 1000
KEY = 16  # bytes of a turn's digest
NO_ENDS = hashlib.sha256().hexdigest()
WORD = r"[^\x20\x09-\x0D]+"

SHARD_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("words", pa.int64()),
    ("ends_sha256", pa.string()), ("prefix", pa.binary()), ("parent_prefix", pa.binary()),
    ("ends", pa.list_(pa.int64()))])
SHARD_TYPE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
              "saved_tokens long, words long, ends_sha256 string, prefix binary, parent_prefix binary, ends array<long>")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class DoubleArray:
    """A trie over dense ids from 1: the child of node s by id c is t = base[s] + c if check[t] == s."""

    WINDOW = 4096

    def __init__(self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Pack the sequences ids[start:start + length], level by level from the root (node 0)."""
        self.base = np.zeros(self.WINDOW, np.int64)
        self.check = np.full(self.WINDOW, -1, np.int64)
        self.check[0] = 0
        self._low = self._used = 1  # no cell before _low is free
        at = np.zeros(len(starts), np.int64)
        for level in range(int(lengths.max(initial=0))):
            here = lengths > level
            at, starts, lengths = at[here], starts[here], lengths[here]
            step = ids[starts + level]
            self._add(np.unique(np.stack([at, step]), axis=1))
            at = self.walk(at, step)

    def walk(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The child of each node by its id; every one must exist."""
        cells = self.base[nodes] + ids
        if not np.array_equal(self.check[cells], nodes):
            raise ValueError("a sequence is not in the trie")
        return cells

    def _add(self, pairs: np.ndarray) -> None:
        """Store the children of nodes that had none: (node, id) pairs in order."""
        parents, first, count = np.unique(pairs[0], return_index=True, return_counts=True)
        for parent, i, n in zip(parents[count > 1], first[count > 1], count[count > 1]):
            children = pairs[1, i:i + n]
            self._put(parent, children, self._fit(children - children[0]) - children[0])
        single = count == 1
        self._reserve(self._used + single.sum())
        cells = self._low + np.flatnonzero(self.check[self._low:] < 0)[:single.sum()]
        self._put(parents[single], pairs[1, first[single]], cells - pairs[1, first[single]])
        self._low += int(np.argmax(self.check[self._low:] < 0))

    def _put(self, parents, ids: np.ndarray, base) -> None:
        self.base[parents] = base
        self.check[base + ids] = parents
        self._used += len(ids)

    def _fit(self, gaps: np.ndarray) -> int:
        """The first cell from which all cells at these distances are free."""
        start = self._low
        while True:
            self._reserve(start + int(gaps[-1]) + self.WINDOW)
            free = np.ones(self.WINDOW, bool)
            for gap in gaps:
                free &= self.check[start + gap:start + gap + self.WINDOW] < 0
            if free.any():
                return start + int(np.argmax(free))
            start += self.WINDOW

    def _reserve(self, size: int) -> None:
        """Have more than ``size`` cells."""
        if more := max(0, size + 1 - len(self.check)):
            more = max(more, len(self.check) // 2)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))


def _dense_ids(keys: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Ids from 1 in order of depth, so that the children of a node are close together."""
    order = np.argsort(depth, kind="stable")
    _, first, same = np.unique(keys[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(1, len(first) + 1)
    ids = np.empty(len(keys), np.int64)
    ids[order] = rank[same]
    return ids


def _shard_nodes(convs: list[int], paths: list[bytes], words: list[list[int]]) -> pa.RecordBatch:
    """The nodes of one shard of conversations, sorted by path, then id.

    Only nodes on the path of the first or last conversation can have members in other shards.
    They carry ``prefix``, a digest of their path, and what their other descendants add up to.
    """
    conv, lengths = np.array(convs), np.array([len(p) // KEY for p in paths])
    starts = np.cumsum(lengths) - lengths
    depth = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    ids = _dense_ids(np.frombuffer(b"".join(paths), f"S{KEY}"), depth)
    said = np.array([w for each in words for w in each], np.int64)
    trie = DoubleArray(ids, starts, lengths)

    size = len(trie.check)
    n_convs, n_words, level_of = (np.zeros(size, np.int64) for _ in range(3))
    smallest = np.full(size, np.iinfo(np.int64).max)
    prefix: dict[int, bytes] = {}
    digests = {i: hashlib.md5() for i in {0, len(conv) - 1}}
    levels, ends = [], []
    at, who = np.zeros(len(conv), np.int64), np.arange(len(conv))
    for level in range(int(lengths.max()) + 1):
        np.add.at(n_convs, at, 1)
        np.minimum.at(smallest, at, conv[who])
        levels.append(np.unique(at))
        level_of[levels[-1]] = level
        for i, digest in digests.items():
            if lengths[i] >= level:
                digest.update(paths[i][KEY * (level - 1):KEY * level] if level else b"")
                prefix[int(at[np.searchsorted(who, i)])] = digest.digest()
        done = lengths[who] == level
        ends.append((at[done], conv[who[done]]))
        at, who = at[~done], who[~done]
        at = trie.walk(at, ids[starts[who] + level])
        n_words[at] = said[starts[who] + level]

    shared = np.zeros(size, bool)
    shared[list(prefix)] = True
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for nodes in reversed(levels[1:]):
        own = nodes[~shared[nodes]]
        leaves[own] += children[own] == 0
        saved[own] += (n_convs[own] - 1) * n_words[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], part)

    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    sha, more = dict.fromkeys(nodes.tolist(), NO_ENDS), []
    end_at, end_conv = (np.concatenate(x) for x in zip(*ends))
    order = np.argsort(end_at, kind="stable")
    for found in np.split(order, np.flatnonzero(np.diff(end_at[order])) + 1):
        node = int(end_at[found[0]])
        if node in prefix:
            more += [(prefix[node], end_conv[found[i:i + ENDS]]) for i in range(0, len(found), ENDS)]
        else:
            sha[node] = hashlib.sha256(",".join(map(str, end_conv[found].tolist())).encode()).hexdigest()
    known = ~shared[parents]
    rows = {
        "conv_id": smallest[nodes], "depth": level_of[nodes],
        "parent_conv_id": pa.array(smallest[parents], mask=~known),
        "n_convs": n_convs[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes],
        "saved_tokens": saved[nodes], "words": n_words[nodes], "ends_sha256": [sha[n] for n in nodes.tolist()],
        "prefix": [prefix.get(n) for n in nodes.tolist()],
        "parent_prefix": [prefix.get(p) if n else None for n, p in zip(nodes.tolist(), parents.tolist())],
        "ends": pa.nulls(len(nodes), pa.list_(pa.int64()))}
    lists = {"conv_id": [int(c[0]) for _, c in more], "prefix": [p for p, _ in more], "ends": [c for _, c in more]}
    return pa.concat_tables([pa.table([rows[f.name] for f in SHARD_SCHEMA], SHARD_SCHEMA), pa.table(
        [lists.get(f.name, pa.nulls(len(more), f.type)) for f in SHARD_SCHEMA], SHARD_SCHEMA)]
    ).combine_chunks().to_batches()[0]


def _shards(shard_turns: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        turns = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held[0] and turns + len(row[2]) > shard_turns:
                    yield _shard_nodes(*held)
                    held, turns = ([], [], []), 0
                for column, value in zip(held, row):
                    column.append(value)
                turns += len(row[2]) + 1
        if held[0]:
            yield _shard_nodes(*held)
    return build


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversation ids, which arrive in order, as lists."""
    now, digest = None, hashlib.sha256()
    row = lambda: pa.record_batch({"prefix": pa.array([now], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for prefix, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if prefix != now:
                if now is not None:
                    yield row()
                now, digest = prefix, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
    if now is not None:
        yield row()


def _with_subtrees(nodes: DataFrame, depth: int) -> DataFrame:
    """``nodes`` (prefix, above, leaves, saved) with leaves and saved summed over each subtree.

    Every node adds its sum to the node 1, 2, 4, ... levels above it, so few passes are needed.
    """
    for _ in range(depth.bit_length()):
        nodes = materialized(nodes)
        below = nodes.where("above IS NOT NULL").groupBy(F.col("above").alias("prefix")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        onward = nodes.select(F.col("prefix").alias("above"), F.col("above").alias("next"))
        nodes = nodes.join(below, "prefix", "left").join(onward, "above", "left").select(
            "prefix", F.col("next").alias("above"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
    return nodes


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on (the root).

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may add conversations
    without turns.  A node is known by its depth and its smallest conversation:

    - conv_id, depth, parent_conv_id (NULL for the root)
    - n_convs: conversations that start with its turns; n_children; n_leaves: childless nodes in its subtree
    - saved_tokens: words that need not be computed again if each node of its subtree is computed once
    - ends_sha256: digest of the comma-joined ids of the conversations that end at it, in ascending order

    Turns are ordered by ``turn``, NULL first; ties, repeated rows included, all count and are ordered
    by a digest of their content.  NULL roles and texts count as empty.  Turns are equal if their 128-bit
    digests are.  Rows without a conv_id are left out, and no rows give no nodes.  Other columns may have any name.

    Conversations are sorted by their turns' digests, so that a shard of the sorted list shares only
    the nodes along its two edges with others.  Each shard becomes a double-array trie in one
    task; the shared nodes' counts are merged afterwards.  Copies of one conversation may
    fill many shards.  A conversation's digests (not its texts) are held as one value.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
        F.regexp_count(text, F.lit(WORD)).alias("words")).alias("said"))
    if conversations is not None:
        digests = digests.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = digests.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform("said", lambda t: t["key"]), "")).alias("path"),
        F.transform("said", lambda t: t["words"]).alias("words"))
    shards = materialized(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                          .mapInArrow(_shards(shard_turns), SHARD_TYPE))

    parts = shards.where("prefix IS NOT NULL AND ends IS NULL").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.max("parent_prefix").alias("parent_prefix"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    parts = materialized(parts)
    among = parts.groupBy(F.col("parent_prefix").alias("prefix")).agg(F.count("*").alias("more"))
    merged = materialized(parts.join(among, "prefix", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0))))
    depth = merged.agg(F.max("depth")).first()[0] or 0
    sums = _with_subtrees(merged.select(
        "prefix", F.col("parent_prefix").alias("above"),
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved")), depth)
    ends = (shards.where("ends IS NOT NULL").select("prefix", "ends", "conv_id").repartition("prefix")
            .sortWithinPartitions("prefix", "conv_id").select("prefix", "ends")
            .mapInArrow(_ends_digests, "prefix binary, ends_sha256 string"))
    shared = (merged.drop("n_leaves", "saved_tokens").join(
        sums.select("prefix", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")), "prefix")
        .join(ends, "prefix", "left").fillna(NO_ENDS, ["ends_sha256"]))

    above = bounded_broadcast(merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("above")))
    nodes = shards.where("prefix IS NULL").select(*NODE, "parent_prefix").unionByName(
        shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*NODE, "parent_prefix"))
    return nodes.join(above, "parent_prefix", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*NODE)
