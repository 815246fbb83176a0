"""Hard negatives: for an anchor and its nearest neighbours, close vectors of other labels."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climagrid.operators.common import materialized
from climagrid.session import run_dir, ship_package

#: Anchors of one spanning tree, and trees that are sent to all tasks at once.
TREE_ANCHORS = 512
TREES_AT_ONCE = 32
#: Scores are whole numbers; sums of squares of lengths may be off by this much.
SLACK = 1e-6

TREE = "ids binary, labels binary, vectors binary, parents binary, edges binary"


class Tree(NamedTuple):
    """Anchors in an order in which each one's parent comes before it (the first has none)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray  # distance to the parent


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of ``width``; shorter ones are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """The shortest tree that links all anchors, grown from the first."""
    n = len(ids)
    squares = (vectors ** 2).sum(axis=1)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    order, place, outside = [], np.zeros(n, np.int64), np.ones(n, bool)
    at = 0
    for k in range(n):
        order.append(at)
        place[at], outside[at] = k, False
        apart = np.maximum(squares + squares[at] - 2 * vectors @ vectors[at], 0)
        closer = outside & (apart < near)
        near[closer], parent[closer] = apart[closer], at
        at = int(np.argmin(np.where(outside, near, np.inf)))
    edges = np.sqrt(np.where(parent[order] >= 0, near[order], 0))
    return Tree(ids[order], labels[order], vectors[order], place[parent[order]], edges)


def _trees(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TREE_ANCHORS):
                ids, labels, vectors = batch.slice(start, TREE_ANCHORS).columns
                tree = spanning_tree(ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width))
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in tree], list(Tree._fields))
    return pack


def _unpacked(row, width: int) -> Tree:
    ids, labels, vectors, parents, edges = (np.frombuffer(x, t) for x, t in zip(row, "qqdqd"))
    return Tree(ids, labels, vectors.reshape(-1, width), parents, edges)


def _scores(tree: Tree, vectors: np.ndarray, norms: np.ndarray, least, most) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per anchor of the tree: the rows whose score may lie in its window, and their exact scores.

    The score of a row at an anchor differs from that at the anchor's parent by at most the edge
    times the row's norm.  Only rows whose bounds overlap the window (``least``, ``most``) are scored.
    """
    low = np.empty((len(tree.ids), len(vectors)))
    high = np.empty_like(low)
    for k, (parent, edge) in enumerate(zip(tree.parents, tree.edges)):
        if k == 0:
            rows, low[0] = np.arange(len(vectors)), vectors @ tree.vectors[0]
            high[0] = low[0]
        else:
            reach = edge * norms * (1 + SLACK) + SLACK
            low[k], high[k] = low[parent] - reach, high[parent] + reach
            rows = np.flatnonzero((high[k] >= least(k)) & (low[k] <= most(k)))
            low[k, rows] = high[k, rows] = vectors[rows] @ tree.vectors[k]
        yield rows, low[k, rows].astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n by score, highest first; the smaller id wins a tie."""
    if len(scores) > 4 * n:
        near = scores >= np.partition(scores, -n)[-n]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:n]
    return scores[order], ids[order]


class _Found:
    """The best rows so far for one anchor, or for one anchor and positive."""

    def __init__(self, n: int):
        self.n, self.scores, self.ids = n, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        """A lower score cannot enter any more."""
        return self.scores[-1] if len(self.scores) == self.n else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            self.scores, self.ids = _best(np.append(self.scores, scores), np.append(self.ids, ids), self.n)


def _search(trees, width: int, n: int, positives: dict | None, band: tuple[int, int]):
    """Scan rows for the positives of each anchor, or for the negatives of each of its ``positives``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_unpacked(row, width) for row in trees.value]
        rivals = {int(a): (positives.value.get(int(a), []) if positives else [(None, None)]) for t in held for a in t.ids}
        found = {(a, p): _Found(n) for a, pairs in rivals.items() for p, _ in pairs}

        def window(tree: Tree, k: int) -> tuple[float, float]:
            anchor = int(tree.ids[k])
            lowest = [max(found[anchor, p].least(), -np.inf if s is None else band[0] * s / 100) for p, s in rivals[anchor]]
            return min(lowest, default=np.inf), max(
                (np.inf if s is None else band[1] * s / 100 for _, s in rivals[anchor]), default=-np.inf)

        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = _matrix(batch.column(2), width)
            norms = np.sqrt((vectors ** 2).sum(axis=1))
            for tree in held:
                bounds = _scores(tree, vectors, norms, lambda k: window(tree, k)[0], lambda k: window(tree, k)[1])
                for k, (rows, scores) in enumerate(bounds):
                    anchor = int(tree.ids[k])
                    same = labels[rows] == tree.labels[k]
                    fit = ~same if positives else same & (ids[rows] != anchor)
                    scores, near = scores[fit], ids[rows[fit]]
                    for p, s in rivals[anchor]:
                        best = found[anchor, p]
                        keep = scores >= best.least()
                        if s is not None:
                            keep &= (band[0] * s <= 100 * scores) & (100 * scores <= band[1] * s)
                        best.add(scores[keep], near[keep])
        rows = [(a, p, s, int(i), int(x)) for a, pairs in rivals.items() for p, s in pairs
                for x, i in zip(found[a, p].scores, found[a, p].ids)]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                              ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"])
    return scan


FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"


def _first(found: DataFrame, n: int) -> DataFrame:
    """The first n of what all tasks found, ranked from 1, per anchor and positive."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, n_positives: int = 5, n_negatives: int = 5,
                   band: tuple[int, int] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on them.  Components
    become floor(scale * x), so that scores (inner products) are whole numbers and exact below 2**53.
    Higher scores come first, then smaller ids.  An anchor's positives are its first
    ``n_positives`` other rows of the same label.  Each gets the first ``n_negatives`` rows of other
    labels whose score is at least ``band[0]`` and at most ``band[1]`` percent of the positive's.

    Rows without id, label or vector, or with a missing or non-finite component, take no part.
    Of rows with the same id, the one with the smallest label, then vector, counts.  Shorter vectors are
    filled with zeros.  Without anchors the result is empty.  Other columns may have any name.

    Anchors are packed into spanning trees of near ones, and a bounded number of trees at a time is sent
    to all tasks, which read the rows in blocks.  A task returns its best rows only.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("is_anchor"),
        F.struct(F.col("label").cast("long").alias("label"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).alias("row"))
    rows = materialized(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
                        .select("vec_id", "row.label", "row.vector", "is_anchor"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    candidates = rows.select("vec_id", "label", "vector")
    # Vectors with the same signs are neighbours in this order, and so in the trees.
    trees = materialized(rows.where("is_anchor").orderBy(F.transform("vector", lambda x: x > 0), "vec_id").select(
        *candidates.columns).mapInArrow(_trees(width), TREE))

    folder = run_dir(spark, "negatives")
    spark.createDataFrame([], f"{FOUND}, rank int").write.parquet(folder)
    sent: list = []

    def mine() -> None:
        packed = spark.sparkContext.broadcast([tuple(map(bytes, t)) for t in sent])
        nearest: dict[int, list[tuple[int, int]]] = {}
        for r in _first(candidates.mapInArrow(_search(packed, width, n_positives, None, band), FOUND), n_positives).collect():
            nearest.setdefault(r.anchor_id, []).append((r.found_id, r.found_score))
        positives = spark.sparkContext.broadcast(nearest)
        _first(candidates.mapInArrow(_search(packed, width, n_negatives, positives, band), FOUND), n_negatives).write.mode(
            "append").parquet(folder)
        sent.clear()

    for tree in trees.toLocalIterator():
        sent.append(tree)
        if len(sent) == TREES_AT_ONCE:
            mine()
    if sent:
        mine()
    return spark.read.parquet(folder).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("found_score").alias("negative_score"))
