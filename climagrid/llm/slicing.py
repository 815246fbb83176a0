"""Exchanging fingerprints between slices of a corpus and the owners of hash ranges.

A corpus is dealt into slices of a few megabytes by a hash of its rows.  A slice can be
computed again at any time and gives the same sorted fingerprints, so it can send them
bare (no document, no position) and read the answer from one bit for each.  Owners hold
one range of the hash space each.  Slices and ranges grow in number with the corpus,
never in size, and no key, however frequent, fills a task with rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 3 << 20
OWNER_BYTES = 12 << 20
PIECE_BYTES = 1 << 20

REPLY = "slice long, kind string, owner int, bits binary"
TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
         "double": pa.float64(), "boolean": pa.bool_()}

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def sliced(docs: DataFrame, id_col: str, text_col: str,
           partitions: int | None = None) -> tuple[DataFrame, int]:
    """(slice, doc_id, text as bytes) partitioned by slice, and the bytes of all texts.

    A NULL text is empty.  Rows spread by id and text together, so repeated or NULL ids
    do not crowd into one slice.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / SLICE_BYTES))
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / (64 << 20)))
    where = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("long")
    return rows.withColumn("slice", where).repartition(partitions or tasks, "slice"), total


def whole_row(docs: DataFrame) -> Column:
    """All columns as one value, whatever their names."""
    return F.struct(*[column(c).alias(c) for c in docs.columns])


def column(name: str) -> Column:
    """The column with exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def owner_count(total_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / OWNER_BYTES))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHash:
    """Hashes of any substring of a buffer from one running sum (modulo 2**64)."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, buffer: np.ndarray):
        n = len(buffer) + 1
        if len(PrefixHash._up) < n:
            size = max(n, PIECE_BYTES + (PIECE_BYTES >> 2))
            for name, step in (("_up", ODD), ("_down", ODD_INVERSE)):
                powers = np.full(size, step, np.uint64)
                powers[0] = 1
                setattr(PrefixHash, name, np.multiply.accumulate(powers))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_VALUES[buffer] * PrefixHash._up[:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * PrefixHash._down[start])

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes."""
        n = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:n]) * PrefixHash._down[:n])


def pieces(texts: list[bytes], limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together; a longer text is alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield first, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every white-space separated word, and the number of words of each text."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in pieces(texts):
        buffer = np.frombuffer(b"\n" + b"\n".join(texts[a:b]) + b"\n", np.uint8)
        white = WHITE[buffer]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        hashes.append(PrefixHash(buffer).of(starts, ends))
        bounds = np.cumsum([1] + [len(t) + 1 for t in texts[a:b]])
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(hashes), np.concatenate(counts)


def rolling_words(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for j in range(width if n else 0):
        total += words[j:j + n] * FACTORS[j]
    return mixed(total)


def encode_sorted(values: np.ndarray) -> bytes:
    """Golomb-Rice code of ascending values; the remainders take whole bytes."""
    if not len(values):
        return b""
    steps = np.diff(values, prepend=np.uint64(0))
    mean = max(1, int(values[-1]) // len(values))
    width = min(8, max(1, math.ceil((math.log2(mean) - 2) / 8)))
    high = (steps >> np.uint64(8 * width)).astype(np.int64) if width < 8 else np.zeros(len(steps), np.int64)
    low = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    marks = np.cumsum(high + 1) - 1
    bits = np.zeros(int(marks[-1]) + 1, np.uint8)
    bits[marks] = 1
    head = np.array([len(values), width], "<u4").tobytes()
    return head + low.tobytes() + np.packbits(bits).tobytes()


def decode_sorted(code: bytes) -> np.ndarray:
    if not code:
        return np.zeros(0, np.uint64)
    n, width = (int(x) for x in np.frombuffer(code, "<u4", 2))
    low = np.zeros((n, 8), np.uint8)
    low[:, :width] = np.frombuffer(code, np.uint8, n * width, 8).reshape(n, width)
    marks = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, offset=8 + n * width)))[:n]
    steps = low.reshape(-1).view("<u8").astype(np.uint64)
    if width < 8:
        steps += (np.diff(marks, prepend=-1) - 1).astype(np.uint64) << np.uint64(8 * width)
    return np.cumsum(steps, dtype=np.uint64)


@lru_cache(maxsize=8)
def range_bounds(owners: int, bits: int = 64) -> np.ndarray:
    """The first value of each owner's range, for values of so many bits."""
    return np.array([-((-i << bits) // owners) for i in range(owners)], np.uint64)


def packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags.astype(np.uint8)).tobytes()


def unpacked(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) \
        else np.zeros(0, np.int64)


def table_of(schema: str, rows: list[tuple]) -> pa.Table:
    """An Arrow table of rows for a schema such as "id long, text binary"."""
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(column, TYPES[kind])
                     for (name, kind), column in zip(fields, columns)})


def texts_of(table: pa.Table) -> list[bytes]:
    return table.column("text").to_pylist()


def cuts_of(sorted_values: np.ndarray, owners: int, bits: int = 64) -> np.ndarray:
    """Where each owner's part of the sorted values begins, and their end."""
    return np.append(np.searchsorted(sorted_values, range_bounds(owners, bits)), len(sorted_values))


def replies(kind: str, owner: int, requests: pa.Table, flags: np.ndarray, sizes: list[int]) -> pa.Table:
    """Each slice's share of an owner's answers."""
    ends = np.cumsum(sizes)
    return table_of(REPLY, [(s, kind, owner, packed(flags[e - n:e]))
                            for s, e, n in zip(requests.column("slice").to_pylist(), ends, sizes)])


def read_replies(answers: pa.Table, kind: str, sorted_values: np.ndarray, bits: int,
                 owners: int) -> np.ndarray:
    """The owners' bits in the order of the slice's sorted values."""
    flags, cuts = np.zeros(len(sorted_values), bool), cuts_of(sorted_values, owners, bits)
    for row in answers.to_pylist():
        if row["kind"] == kind:
            a, b = cuts[row["owner"]], cuts[row["owner"] + 1]
            flags[a:b] = unpacked(row["bits"], b - a)
    return flags
