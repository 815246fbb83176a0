"""Exact deduplication: compressed fingerprints find suspects, their bytes confirm them."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climagrid.llm.slicing import (REPLY, column, cuts_of, decode_sorted, encode_sorted, mixed, packed,
                                   range_bounds, read_replies, replies, table_of, unpacked, whole_row)
from climagrid.operators.common import materialized
from climagrid.session import shared_root, ship_package

BLOCK_ROWS = 1 << 14
OWNER_ROWS = 1 << 20
BLOCK = "slice long, rows int, doc_ids binary, known binary, digests binary"
# Relays are met again by number, so it has the type of a reply's slice: Spark deals int and long apart.
REQUEST = "owner long, slice long, hashes binary, again binary"
RESULT = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
ROW = "row long, doc_id long, text_sha256 string, suspect boolean"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Each partition digests its texts and sends the sorted 64-bit fingerprints, Golomb-coded,
    to the owners of their hash ranges: each one once for every block of rows, with a bit that tells
    whether the block has it again.  They travel in two steps, so that messages stay long however
    many blocks and owners there are: relays merge those of many blocks in one wide range, and send
    them on to the owners within it.  Owners answer with bitmaps of the fingerprints that occur
    twice, which go back the same way.  Only the texts of those suspects are shuffled, and grouped by their bytes
    with copies merged before the shuffle, so a text in a third of all rows is one row of
    each task.

    Returns one row per input row: doc_id, keep_id (largest id of the group), group_size,
    kept and text_sha256 (of the lower-cased text).  A NULL text is empty.  A NULL id is
    smaller than any other.  Of repeated rows with the id that stays, one is kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_root(spark)
    texts = docs.select(column(id_col).cast("long").alias("doc_id"),
                        F.coalesce(column(text_col), F.lit("")).alias("text"))
    blocks = texts.mapInArrow(_digests, BLOCK).checkpoint()
    rows = _with_suspects(blocks).checkpoint()
    suspects = rows.filter("suspect")

    key = F.coalesce("doc_id", F.lit(-1 << 63)).alias("key")
    wanted = suspects.select(key).distinct()
    equal = (texts.withColumn("key", key).join(wanted, "key", "left_semi")
             .groupBy(F.translate("text", UPPER, LOWER).alias("text"))
             .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
             .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    stays = suspects.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row"))["row"].alias("keep_row"))
    # Stored, so that the rows of a very frequent text can be split over tasks when they meet it.
    groups = materialized(equal.join(stays, "text_sha256"))
    grouped = suspects.join(groups, "text_sha256").withColumn("kept", F.col("row") == F.col("keep_row"))
    alone = rows.filter("not suspect").select(
        "*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    return grouped.select(*RESULT).unionByName(alone.select(*RESULT))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with their columns."""
    sha = F.sha2(F.translate(F.coalesce(column(text_col), F.lit("")), UPPER, LOWER), 256)
    rows = docs.select(whole_row(docs).alias("row"), sha.alias("sha"),
                       F.coalesce(column(id_col).cast("long"), F.lit(-1 << 63)).alias("key"))
    gone = (exact_duplicates(docs, id_col, text_col).filter("not kept")
            .groupBy(F.coalesce("doc_id", F.lit(-1 << 63)).alias("key"), F.col("text_sha256").alias("sha"))
            .agg(F.max(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("repeated")))
    marked = rows.join(materialized(gone), ["key", "sha"], "left")
    # Repeated rows with the id that stays: one of them is kept.
    first = marked.filter("repeated").dropDuplicates(["key", "sha"])
    return marked.filter("repeated is null").unionByName(first).select("row.*")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lower-cased texts, in numbered blocks of rows."""
    block = TaskContext.get().partitionId() << 20
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            ids = part.column(0).to_pylist()
            digests = b"".join(hashlib.sha256(t.as_py().encode().translate(FOLD)).digest()
                               for t in part.column(1))
            yield from table_of(BLOCK, [(
                block, len(ids), np.array([x or 0 for x in ids], np.int64).tobytes(),
                np.array([x is not None for x in ids]).tobytes(), digests)]).to_batches()
            block += 1


def _fingerprints(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, ">u8")[::4].astype(np.uint64)


class Routes:
    """The way of fingerprints from blocks over relays to owners.

    The hash space has ``wide`` ranges of ``wide`` owners each.  A relay takes one wide range from
    so many blocks that it holds about as much as an owner.
    """

    def __init__(self, blocks: int, rows: int):
        self.wide = max(1, math.ceil(math.sqrt(rows / OWNER_ROWS)))
        self.owners = self.wide ** 2
        self.bundles = max(1, math.ceil(blocks * BLOCK_ROWS / OWNER_ROWS / self.wide))

    def relay(self, block: int, part: int) -> int:
        return int(mixed(np.array([block], np.uint64))[0]) % self.bundles * self.wide + part


def _with_suspects(blocks: DataFrame) -> DataFrame:
    count, total = blocks.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    routes = Routes(count, total)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, times = np.unique(_fingerprints(row["digests"]), return_counts=True)
                yield from table_of(REQUEST, [
                    (routes.relay(row["slice"], i), row["slice"], hashes, again)
                    for i, hashes, again in _messages(values, times > 1, routes.wide)]).to_batches()

    def forward(key: tuple, table: pa.Table) -> pa.Table:
        relay = key[0].as_py()
        values, again, _, _ = _merged(table, range_bounds(routes.wide)[relay % routes.wide])
        return table_of(REQUEST, [(i, relay, *x) for i, *x in _messages(values, again, routes.owners)])

    def back(key: tuple, asked: pa.Table, answers: pa.Table) -> pa.Table:
        part = key[0].as_py() % routes.wide
        values, _, of, sizes = _merged(asked, range_bounds(routes.wide)[part])
        return replies("twice", part, asked, read_replies(answers, "twice", values, 64, routes.owners)[of], sizes)

    def mark(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _mark(left.to_pylist(), right, routes.wide)

    asked = blocks.mapInArrow(ask, REQUEST).groupBy("owner")
    answers = asked.applyInArrow(forward, REQUEST).groupBy("owner").applyInArrow(_twice, REPLY)
    bitmaps = asked.cogroup(answers.groupBy("slice")).applyInArrow(back, REPLY)
    return blocks.groupBy("slice").cogroup(bitmaps.groupBy("slice")).applyInArrow(mark, ROW)


def _messages(values: np.ndarray, again: np.ndarray, ranges: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Distinct sorted fingerprints by hash range: its number, their code, and whether each occurs again."""
    lower, cuts = range_bounds(ranges), cuts_of(values, ranges)
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        a, b = cuts[i], cuts[i + 1]
        yield i, encode_sorted(values[a:b] - lower[i]), packed(again[a:b])


def _merged(table: pa.Table, lower: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The distinct fingerprints of some messages, whether each occurs twice or more, the place of
    every sent one among them, and how many each message has."""
    parts = [decode_sorted(x) for x in table.column("hashes").to_pylist()]
    again = [unpacked(x, len(part)) for x, part in zip(table.column("again").to_pylist(), parts)]
    values, of, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    twice = times > 1
    twice[of[np.concatenate(again)]] = True
    return values + lower, twice, of, [len(x) for x in parts]


def _twice(key: tuple, table: pa.Table) -> pa.Table:
    """One bit per fingerprint of a relay: it occurs twice or more, in one block or in several."""
    _, twice, of, sizes = _merged(table, np.uint64(0))
    return replies("twice", key[0].as_py(), table, twice[of], sizes)


def _mark(blocks: list[dict], bitmaps: pa.Table, owners: int) -> pa.Table:
    rows = []
    for block in blocks:
        values, of = np.unique(_fingerprints(block["digests"]), return_inverse=True)
        suspect = read_replies(bitmaps, "twice", values, 64, owners)[of]
        ids = np.frombuffer(block["doc_ids"], np.int64).tolist()
        known = np.frombuffer(block["known"], bool).tolist()
        digest = block["digests"].hex()
        rows += [(block["slice"] * BLOCK_ROWS + i, ids[i] if known[i] else None,
                  digest[64 * i:64 * i + 64], bool(suspect[i])) for i in range(len(ids))]
    return table_of(ROW, rows)
