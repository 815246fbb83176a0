"""Near-duplicate groups by SimHash fingerprints, linked by a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.llm.components import connected_components
from climagrid.llm.exact_dedup import FOLD
from climagrid.llm.slicing import column, group_starts, pieces, whole_row
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.session import ship_package

NODE_SIZE = 1 << 15      # fingerprints below one node of the shared top of the trie, on average
CROWD = 1 << 18          # fingerprints of one node that a task joins at once; larger nodes are cut
FRONTIER = 1 << 17       # node pairs that are split at once
SMALL = 8                # node pairs with fewer leaf pairs are compared leaf by leaf
SEED = 42
LAST = (1 << 63) - 1


def simhash_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_distance`` bits or fewer.

    Distinct fingerprints form a binary trie.  It is joined with itself: pairs of nodes are
    split together, differing bits add up, and a pair goes once they exceed what is allowed.
    Of k + 2 blocks of bits, k errors leave two blocks equal.  So there is one trie for every pair
    of blocks, which lead its fingerprints and must be equal: a fingerprint goes to one task for
    each pair (15 for four bits), however large the table.  A node that near copies crowd is cut
    into parts, and each two parts meet in a task.  A task emits a tree for each group it finds,
    never its pairs, and skips node pairs that are already one group.

    Returns one row per input row: doc_id, fingerprint (signed long) and component_id, the
    smallest doc_id of the group.  A NULL or empty text has fingerprint zero, linked like any
    other.  A NULL id never names a group unless the group has no other.
    """
    return _grouped(docs, shingle, max_distance, id_col, text_col).select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of ``simhash_groups``, with the columns of ``docs``: that with the
    smallest id (NULL last), and of repeated rows any one."""
    rows = docs.select(whole_row(docs).alias("row"), F.xxhash64(column(text_col)).alias("text_hash"),
                       F.coalesce(column(id_col).cast("long"), F.lit(LAST)).alias("key"))
    stays = (_grouped(docs, shingle, max_distance, id_col, text_col)
             .groupBy("component", F.coalesce("doc_id", F.lit(LAST)).alias("key"), "text_hash")
             .agg(F.count("*").alias("copies"))
             .groupBy("component").agg(F.min(F.struct("key", "text_hash", "copies")).alias("first")).select("first.*"))
    kept = rows.join(materialized(stays), ["key", "text_hash"])
    once = kept.filter("copies > 1").dropDuplicates(["key", "text_hash"])
    return kept.filter("copies = 1").unionByName(once).select("row.*")


def _grouped(docs, shingle, max_distance, id_col, text_col) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) per input row."""
    ship_package(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column("text")]
            found = [fingerprints(texts[a:b], shingle) for a, b in pieces(texts)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "fingerprint": pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))})

    prints = materialized(
        docs.select(column(id_col).cast("long").alias("doc_id"), F.xxhash64(column(text_col)).alias("text_hash"),
                    column(text_col).alias("text"))
        .mapInArrow(digest, "doc_id long, text_hash long, fingerprint long"))
    distinct = materialized(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(_links(distinct.select("fingerprint"), max_distance))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = materialized(named.select("fingerprint", "component").join(smallest, "component"))
    return prints.join(lookup, "fingerprint")


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """The SimHash of each text: a bit is 1 if set in over half the hashes of its shingles."""
    hashes, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.translate(FOLD).split()
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1 if words else np.zeros(0, np.int64)
        starts = np.concatenate(([0], ends[:-1] + 1)) if words else ends
        last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
        found = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())]
        hashes.append(np.array(found, np.uint64))
        counts.append(len(found))
    return _majority(np.concatenate(hashes), np.array(counts)) if texts else np.zeros(0, np.uint64)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half its hashes, counted in eight bytes at a time."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    counts = counts[some]
    # Runs of at most 255 hashes of one text: a byte holds their count.
    runs = -(-counts // 255)
    text = np.repeat(np.arange(len(some)), runs)
    step = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = np.repeat(np.cumsum(counts) - counts, runs) + 255 * step
    first = np.cumsum(runs) - runs
    lanes = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        ones = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        for byte in range(8):
            out[some] |= (2 * ones[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def block_pairs(max_distance: int) -> list[list[tuple[int, int]]]:
    """For every pair of blocks of bits: all blocks (lowest bit, width), that pair first."""
    edges = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(low, high - low) for low, high in zip(edges, edges[1:])]
    return [[*pair, *(b for b in blocks if b not in pair)] for pair in combinations(blocks, 2)]


def led_by(values: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """The blocks of each fingerprint in this order, from the highest bit down."""
    out = np.zeros(len(values), np.uint64)
    for low, width in blocks:
        out = (out << np.uint64(width)) | ((values >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def _links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect every group."""
    orders = block_pairs(max_distance)
    lead = [first[1] + second[1] for first, second, *_ in orders]
    depth = min([*lead, (distinct.count() // NODE_SIZE).bit_length()])

    def join(key: tuple, table: pa.Table) -> pa.Table:
        order = key[0].as_py() >> 32
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        leaves = led_by(values, orders[order])
        rank = np.argsort(leaves)
        root = trie_groups(leaves[rank], max_distance, lead[order])
        values = values[rank].view(np.int64)
        # The smallest fingerprint names a group, so that tasks which find the same one agree.
        name = np.full(len(values), LAST)
        np.minimum.at(name, root, values)
        name = name[root]
        return pa.table({"a": pa.array(values[values != name]), "b": pa.array(name[values != name])})

    return _dealt(distinct, orders, depth).groupBy("node", "part", "other").applyInArrow(join, "a long, b long")


def _dealt(distinct: DataFrame, orders: list[list[tuple[int, int]]], depth: int) -> DataFrame:
    """Every fingerprint with its top node in each trie, and the two parts of the node that meet."""
    def block(low: int, width: int) -> Column:
        return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))

    nodes = []
    for i, ((low, width), (next_low, next_width), *_) in enumerate(orders):
        lead = F.shiftleft(block(low, width), next_width).bitwiseOR(block(next_low, next_width))
        nodes.append(F.shiftrightunsigned(lead, width + next_width - depth) + F.lit(i << 32))
    dealt = distinct.select("fingerprint", F.explode(F.array(*nodes)).alias("node"))
    crowded = materialized(dealt.groupBy("node").agg(F.count("*").alias("size")).filter(F.col("size") > CROWD)
                           .select("node", F.ceil(F.col("size") * 2 / CROWD).alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    met = (dealt.join(bounded_broadcast(crowded), "node").withColumn("own", part)
           .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .filter("met != own").select("fingerprint", "node", F.least("own", "met").alias("part"),
                                        F.greatest("own", "met").alias("other")))
    alone = F.lit(0).cast("long")
    return (dealt.join(bounded_broadcast(crowded), "node", "left_anti")
            .select("fingerprint", "node", alone.alias("part"), alone.alias("other")).unionByName(met))


def trie_groups(leaves: np.ndarray, most: int, lead: int) -> np.ndarray:
    """The first leaf of each sorted, distinct leaf's group, by joining their trie with itself.

    A node is a range of leaves that share their leading bits; a pair of nodes carries the
    number of leading bits in which they differ.  The first ``lead`` bits must be equal, so the
    join begins with the nodes below them.
    """
    root = np.arange(len(leaves))
    first = group_starts(leaves >> np.uint64(64 - lead))
    end = np.append(first[1:], len(leaves))
    # Columns: begin and end of both nodes, bits used, errors.
    nodes = np.stack((first, end, first, end, np.full(len(first), lead), np.zeros_like(first)), axis=1)[end - first > 1]
    stack = [nodes] if len(nodes) else []
    while stack:
        pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack.append(pairs[FRONTIER:])
            pairs = pairs[:FRONTIER]
        pairs = pairs[~_one_group(root, pairs)]
        a, a_end, b, b_end, _, _ = pairs.T
        small = (a_end - a) * (b_end - b) <= SMALL
        root = _link_leaves(leaves, root, pairs[small], most)
        pairs = _split(leaves, pairs[~small], most)
        if len(pairs):
            stack.append(pairs)
    return root


def _one_group(root: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether all leaves of both nodes are in one group already."""
    changes = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))
    a, a_end, b, b_end, _, _ = pairs.T
    return ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
            & (root[a] == root[b]))


def _split(leaves, pairs, most):
    """The pairs of children of each node pair that stay within the allowed errors."""
    if not len(pairs):
        return pairs
    a, a_end, b, b_end, used, errors = pairs.T
    bit = np.uint64(1) << (63 - used).astype(np.uint64)
    middle = [np.searchsorted(leaves, (leaves[x] & ~(bit | (bit - np.uint64(1)))) | bit) for x in (a, b)]
    a_mid, b_mid = np.clip(middle[0], a, a_end), np.clip(middle[1], b, b_end)
    same, used = a == b, used + 1
    children = [np.stack(x, axis=1) for x in (
        (a, a_mid, b, b_mid, used, errors), (a_mid, a_end, b_mid, b_end, used, errors),
        (a, a_mid, b_mid, b_end, used, errors + 1), (a_mid, a_end, b, b_mid, used, errors + 1))]
    near = errors < most
    children = np.concatenate((children[0], children[1], children[2][near], children[3][near & ~same]))
    a, a_end, b, b_end, _, _ = children.T
    return children[(a < a_end) & (b < b_end) & ~((a == b) & (a_end - a == 1))]


def _link_leaves(leaves, root, pairs, most):
    """Compare all leaves of small node pairs and merge the groups of those that are near."""
    found = []
    a, a_end, b, b_end, _, _ = pairs.T
    for i in range(SMALL):
        for j in range(SMALL // (i + 1)):
            ok = (a + i < a_end) & (b + j < b_end)
            x, y = a[ok] + i, b[ok] + j
            near = (np.bitwise_count(leaves[x] ^ leaves[y]) <= most) & (root[x] != root[y])
            found.append(np.stack((x[near], y[near])))
    x, y = np.concatenate(found, axis=1)
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        left = root[x] != root[y]
        x, y = x[left], y[left]
    return root
