"""Packing tokenised documents into sequences of fixed length by minimum bin slack."""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climagrid.operators.common import materialized
from climagrid.session import ship_package

END_ID = 0
#: A punctuation mark between a letter or digit and white space.
MARK = re.compile(r"[.,;:!?](?<=[^\W_].)(?=[ \n]|\Z)")
CACHE_WORDS = 300_000
BUCKET_ROWS = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens, closed by id 0, in sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut.  How many pieces there are of each length
    is all that planning needs: for one sequence after another, a bitset holds which sums of
    the available lengths can be reached, and the fullest combination is taken, as often as the
    lengths last.  The plan has at most a few rows for each length, however many documents
    there are; pieces then find their place by their rank among those of their length.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A
    NULL or empty text is one piece of the closing id alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model.value)
        for batch in batches:
            rows = [row for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for row in _pieces(doc_id, encoder.ids(text.as_py() or ""), capacity)]
            columns = zip(PIECES.split(", "), zip(*rows))
            yield pa.record_batch({name.split()[0]: pa.array(
                values, pa.int32() if name.endswith("int") else pa.int64()) for name, values in columns})

    pieces = materialized(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                          .mapInArrow(cut, PIECES))
    return place(pieces, capacity)


def _pieces(doc_id, ids: bytes, capacity: int) -> Iterator[tuple]:
    ids += END_ID.to_bytes(4, "little")
    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
        part = ids[4 * start:4 * (start + capacity)]
        yield doc_id, piece, start, len(part) // 4, zlib.crc32(part)


class WordEncoder:
    """Token ids of a text, put together from those of its space-separated words.

    For tokenizers that drop white space and never join what it separates.  Most also lower-case,
    keep runs of letters whole and spell bytes as characters; where a trial bears that out
    (``plain``), marks after a word are words of their own and letters go straight to the model.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(128, 256)) if c.isalpha()}
        self.known: dict[str, bytes] = {}
        trial = "Reading, d\u00e9j\u00e0 \u00dcber.\nOF x2; it's!"
        self.plain = True
        self.plain = self.ids(trial) == self._whole(trial)
        self.known = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, plain: bool) -> bytes:
        if not plain or not word.isalpha() or max(word) > "\u00ff":
            return self._whole(word)
        if not word.isascii():
            word = word.translate(self.spelling)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def ids(self, text: str) -> bytes:
        # A capital sigma's lower case depends on its place; a special token is not lower-cased.
        lower = text.lower()
        plain = self.plain and "\u03a3" not in text and not any(t in lower for t in self.special)
        words = (MARK.sub(r" \g<0>", lower) if plain else text).replace("\n", " ").split(" ")
        if not plain:
            return b"".join(self._word(word, False) for word in words)
        new = set(words).difference(self.known)
        if new and len(self.known) > CACHE_WORDS:
            self.known, new = {}, set(words)
        for word in new:
            self.known[word] = self._word(word, True)
        return b"".join(map(self.known.__getitem__, words))


def fullest(counts: Counter, capacity: int) -> list[int]:
    """The lengths, each as often as available at most, with the largest sum within capacity.

    The longest piece left comes first, so that none is left over for the end.
    """
    lengths = sorted((x for x, n in counts.items() if n), reverse=True)
    room = capacity - lengths[0]
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length] - (length == lengths[0]), room // length)):
            grown = (reached | reached << length) & within
            if grown == reached:
                break
            steps.append((length, reached))
            reached = grown
            if reached >> room & 1:
                break
        if reached >> room & 1:
            break
    chosen, total = [lengths[0]], reached.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(counts: Counter, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rows, first sequence, offset): where pieces go by length and rank."""
    counts, placed = Counter(counts), Counter()
    plan, sequence = [], 0
    while +counts:
        chosen = fullest(counts, capacity)
        each = Counter(chosen)
        times = min(counts[x] // n for x, n in each.items())
        offset = 0
        for length in chosen:
            plan.append((length, placed[length], times, sequence, offset))
            placed[length] += times
            offset += length
        counts.subtract({x: n * times for x, n in each.items()})
        counts = +counts
        sequence += times
    return plan


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces that have a length."""
    sizes = pieces.groupBy("length").count().collect()   # one row per length: capacity at most
    plan = plan_sequences(Counter({r["length"]: r["count"] for r in sizes}), capacity)
    table = np.array(sorted(plan), np.int64).reshape(-1, 5)

    # The rank of a piece among those of its length, counted in buckets of bounded size.
    buckets = max(1, sum(r["count"] for r in sizes) // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)).alias("bucket")
    dealt = pieces.select("*", bucket)
    within = Window.partitionBy("length", "bucket")
    before = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
                             - F.col("count")).alias("before"))
    ranked = dealt.withColumn("rank", F.row_number().over(within.orderBy("doc_id", "piece")) - 1).join(
        before, ["length", "bucket"])
    columns = pieces.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widest = int(table[:, 1].max(initial=0) + table[:, 2].max(initial=0)) + 1
        keys = table[:, 0] * widest + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            step = table[np.searchsorted(keys, length * widest + rank, side="right") - 1]
            found = {"sequence_id": step[:, 3] + rank - step[:, 1], "offset": step[:, 4]}
            yield pa.record_batch({x: batch.column(x) for x in columns} | {
                k: pa.array(v) for k, v in found.items()})

    ranked = ranked.select(*columns, (F.col("rank") + F.col("before")).cast("long").alias("rank"))
    return ranked.mapInArrow(find, f"{PIECES}, sequence_id long, offset long")
