"""Removing passages that repeat an earlier document, found by fixed-block anchors."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climagrid.llm.slicing import (REPLY, cuts_of, decode_sorted, encode_sorted, group_starts,
                                   owner_count, packed, range_bounds, read_replies, replies,
                                   rolling_words, sliced, table_of, texts_of, unpacked,
                                   word_hashes)
from climagrid.session import ship_package

PROBE = "owner int, slice long, hashes binary, reference binary, again binary"
REQUEST = "owner int, slice long, hashes binary, extra binary"
RESULT = "doc_id long, n_words long, n_removed long, text binary"
LAST = np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Drop every word covered by a window of words that a smaller document id also has.

    Each document is an index of non-overlapping reference blocks, short enough that any
    window holds a whole one.  Every rolling block-sized run of words of every document
    probes that index; where one hits, it is extended to the windows around it.  A window
    that a document with a smaller id shares is confirmed, and adjoining confirmed windows
    form the maximal repeats that go.  Documents are never paired with each other: both
    steps ask the owner of a hash range, so a passage in a third of all documents costs
    each slice one entry.

    Returns doc_id, n_words, n_removed and text (UTF-8 bytes: kept words joined by one
    space), one row per input row.  A NULL text has no words.  A NULL id counts as larger
    than any other; rows with the same id do not remove each other's words.
    """
    ship_package(docs.sparkSession)
    parts, total = sliced(docs, id_col, text_col)
    owners, block = owner_count(total), (window + 1) // 2
    # Enough bits that a probe rarely hits a block by chance, however large the corpus.
    bits = min(62, max(24, total.bit_length() + 7))
    slices = parts.groupBy("slice")

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        return _probes(key[0].as_py(), texts_of(table), block, bits, owners)

    def confirm(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return table_of(REQUEST, [])
        return _windows(key[0].as_py(), left, right, window, block, bits, owners)

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _cut(left, right, window, block, bits, owners)

    hits = slices.applyInArrow(probe, PROBE).groupBy("owner").applyInArrow(_answer_probes, REPLY)
    earlier = (slices.cogroup(hits.groupBy("slice")).applyInArrow(confirm, REQUEST)
               .groupBy("owner").applyInArrow(_answer_windows, REPLY))
    return slices.cogroup(hits.unionByName(earlier).groupBy("slice")).applyInArrow(cut, RESULT)


def _blocks(texts: list[bytes], block: int, bits: int):
    """Word hashes, the text of each word, and for each rolling run: start, value, aligned."""
    words, counts = word_hashes(texts)
    owner_text = np.repeat(np.arange(len(texts)), counts)
    runs = rolling_words(words, block) >> np.uint64(64 - bits)
    inside = np.flatnonzero(owner_text[:len(runs)] == owner_text[block - 1:]) if len(runs) \
        else np.zeros(0, np.int64)
    first = np.cumsum(counts) - counts
    aligned = (inside - first[owner_text[inside]]) % block == 0
    return words, owner_text, inside, runs[inside], aligned


def _probes(slice_id: int, texts: list[bytes], block: int, bits: int, owners: int) -> pa.Table:
    _, _, _, runs, aligned = _blocks(texts, block, bits)
    values, of, times = np.unique(runs, return_inverse=True, return_counts=True)
    reference = np.zeros(len(values), bool)
    reference[of[aligned]] = True
    lower, cuts = range_bounds(owners, bits), cuts_of(values, owners, bits)
    return table_of(PROBE, [(i, slice_id, encode_sorted(values[a:b] - lower[i]), packed(reference[a:b]),
                             packed(times[a:b] > 1)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])


def _answer_probes(key: tuple, table: pa.Table) -> pa.Table:
    """One bit per distinct probe of a slice: a reference block has this value and the run occurs at least twice."""
    parts = [decode_sorted(x) for x in table.column("hashes").to_pylist()]
    sizes = [len(x) for x in parts]
    reference, again = (np.concatenate([unpacked(x, n) for x, n in zip(table.column(c).to_pylist(), sizes)])
                        for c in ("reference", "again"))
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    starts = group_starts(values[order])
    lengths = np.diff(np.append(starts, len(values)))
    hit = (((lengths > 1) | np.logical_or.reduceat(again[order], starts))
           & np.logical_or.reduceat(reference[order], starts))
    flags = np.empty(len(values), bool)
    flags[order] = np.repeat(hit, lengths)
    return replies("block", key[0].as_py(), table, flags, sizes)


def _candidates(left, answers, window, block, bits, owners):
    """Windows around the hits: start, hash, and the document id; also the text of each word."""
    texts = texts_of(left)
    words, owner_text, inside, runs, _ = _blocks(texts, block, bits)
    values, of = np.unique(runs, return_inverse=True)
    hit = np.zeros(len(words) + 1, np.int64)
    hit[inside[read_replies(answers, "block", values, bits, owners)[of]]] = 1
    windows = rolling_words(words, window)
    n, before = len(windows), np.concatenate(([0], np.cumsum(hit)))
    start = np.flatnonzero((owner_text[:n] == owner_text[window - 1:])
                           & (before[window - block + 1:][:n] > before[:n])) if n \
        else np.zeros(0, np.int64)
    ids = np.array([LAST if x is None else x for x in left.column("doc_id").to_pylist()], np.int64)
    return texts, owner_text, start, windows[start], ids[owner_text[start]]


def _smallest(hashes: np.ndarray, ids: np.ndarray):
    """Distinct hashes in order, the smallest id of each, and the group of every window."""
    order = np.argsort(hashes, kind="stable")
    starts = group_starts(hashes[order])
    smallest = np.minimum.reduceat(ids[order], starts) if len(starts) else ids[:0]
    group = np.empty(len(hashes), np.int64)
    group[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
    return hashes[order][starts], smallest, group


def _windows(slice_id, left, answers, window, block, bits, owners) -> pa.Table:
    _, _, _, hashes, ids = _candidates(left, answers, window, block, bits, owners)
    distinct, smallest, _ = _smallest(hashes, ids)
    cuts = cuts_of(distinct, owners)
    return table_of(REQUEST, [(i, slice_id, distinct[a:b].tobytes(), smallest[a:b].tobytes())
                            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])


def _answer_windows(key: tuple, table: pa.Table) -> pa.Table:
    """One bit per window of a slice: another slice has it in a document with a smaller id."""
    parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    ids = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("extra").to_pylist()])
    _, smallest, group = _smallest(np.concatenate(parts), ids)
    return replies("window", key[0].as_py(), table, ids > smallest[group], [len(x) for x in parts])


def _cut(left, answers, window, block, bits, owners) -> pa.Table:
    texts, owner_text, start, hashes, ids = _candidates(left, answers, window, block, bits, owners)
    distinct, smallest, group = _smallest(hashes, ids)
    elsewhere = read_replies(answers, "window", distinct, 64, owners)
    repeated = start[(ids > smallest[group]) | elsewhere[group]]
    change = np.zeros(len(owner_text) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + window, -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.searchsorted(owner_text, np.arange(len(texts)), side="right")
    rows, first = [], 0
    for doc_id, text, end in zip(left.column("doc_id").to_pylist(), texts, ends):
        keep, words = kept[first:end], text.split()
        removed = int(end - first - np.count_nonzero(keep))
        rows.append((doc_id, int(end - first), removed,
                     b" ".join(compress(words, keep.tolist()) if removed else words)))
        first = end
    return table_of(RESULT, rows)
