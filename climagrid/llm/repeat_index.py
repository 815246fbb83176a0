"""Removing long byte strings that occur twice, found with run-length compressed text indexes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climagrid.llm.slicing import (ODD, REPLY, PrefixHash, cuts_of, decode_sorted, encode_sorted,
                                   group_starts, mixed, owner_count, packed, pieces,
                                   range_bounds, read_replies, replies, sliced, table_of,
                                   texts_of, unpacked)
from climagrid.session import ship_package

ANCHOR = 50          # bytes of an anchor
PLACE = np.uint64((1 << 30) - 1)
FREQUENT = 2000      # strings with one anchor that an index takes; more are compared by window
INDEX_BYTES = 1 << 20
REQUEST = "owner int, slice long, kind string, hashes binary, extra binary, strings binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, text binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 200, frequent: int = FREQUENT,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Every window of ``length`` bytes is filed under its smallest anchor (by hash), so equal
    windows meet wherever they are.  Neighbouring windows with one anchor form a string.
    Strings whose anchor occurs once in the corpus cannot repeat and stay where they are.
    The distinct others go to the owner of their anchor, which builds a run-length
    compressed Burrows-Wheeler transform over a bounded batch of them, samples the text
    positions at run ends, and streams matching statistics from those samples: within a run
    the match of the next position is one shorter, so the samples give every match, and
    those of ``length`` or more are marked.  Where over ``frequent`` strings share one
    anchor (a passage in very many documents, each with its own surroundings), their windows
    are compared by 64-bit hash instead, in ranges of bounded size; no string is left out.

    Matches never cross documents.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and text (the remaining bytes, which may split a character), one row per
    input row.  A NULL text is empty.  Repeated rows remove each other.
    """
    ship_package(docs.sparkSession)
    parts, total = sliced(docs, id_col, text_col)
    owners = owner_count(total)
    bits = min(62, max(24, total.bit_length() + 7))
    slices = parts.groupBy("slice")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return _ask(key[0].as_py(), table, length, bits, owners)

    def send(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _send(key[0].as_py(), left, right, length, bits, owners)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        return _count_anchors(key[0].as_py(), table, frequent)

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        return _answer(key[0].as_py(), table, length)

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _cut(left, right, length, bits, owners)

    anchors = slices.applyInArrow(ask, REQUEST).groupBy("owner").applyInArrow(count, REPLY)
    marks = (slices.cogroup(anchors.groupBy("slice")).applyInArrow(send, REQUEST)
             .groupBy("owner").applyInArrow(answer, REPLY))
    return slices.cogroup(anchors.unionByName(marks).groupBy("slice")).applyInArrow(cut, RESULT)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) \
        if reach < width else values


class Strings:
    """The strings of a slice: anchor, start, end (in ``buffer``), hash."""

    def __init__(self, texts: list[bytes], length: int, bits: int):
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        found, offset = [], 0
        for a, b in pieces(texts):
            size = sum(len(t) for t in texts[a:b])
            piece = self.buffer[offset:offset + size]
            if size >= length:
                found.append(self._of(piece, self.ends[a:b] - offset, length, offset))
            offset += size
        columns = [np.concatenate(x) for x in zip(*found)] if found else \
            [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        self.anchor, self.start, self.end, self.hash = columns
        self.anchor >>= np.uint64(64 - bits)

    def _of(self, piece, ends, length, offset):
        prefix = PrefixHash(piece)
        hashes = prefix.rolling(ANCHOR)
        # Position in the low bits: of equal anchors in a window the leftmost counts.
        smallest = _smallest((hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64),
                             length - ANCHOR + 1)
        new = np.ones(len(smallest), bool)
        new[1:] = smallest[1:] != smallest[:-1]
        inside = np.ones(len(smallest), bool)
        for end in ends[:-1]:                 # windows that would reach into the next text
            inside[max(0, end - length + 1):end] = False
        starts = np.flatnonzero(inside & (new | np.concatenate(([True], ~inside[:-1]))))
        stop = np.append(np.flatnonzero(new | ~inside), len(smallest))
        last = stop[np.searchsorted(stop, starts, side="right")]
        # Mixed again, as the smallest hashes would crowd into the first owner's range.
        anchors = mixed(hashes[(smallest[starts] & PLACE).astype(np.int64)] ^ ODD)
        stops = last + length - 1
        return anchors, starts + offset, stops + offset, prefix.of(starts, stops)


def _ask(slice_id, table, length, bits, owners) -> pa.Table:
    """Anchors in order, each once, and how many different strings each has (two at least
    if it has a repeated one)."""
    strings = Strings(texts_of(table), length, bits)
    order = np.lexsort((strings.hash, strings.anchor))
    anchor, hashes = strings.anchor[order], strings.hash[order]
    starts = group_starts(anchor)
    counts = np.diff(np.append(starts, len(order)))
    if len(starts):
        different = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (anchor[1:] != anchor[:-1])))
        counts = np.maximum(np.add.reduceat(different.astype(np.int64), starts), 1 + (counts > 1))
    anchors, counts = anchor[starts], np.minimum(counts, 65535).astype("<u2")
    lower, cuts = range_bounds(owners, bits), cuts_of(anchors, owners, bits)
    return table_of(REQUEST, [(i, slice_id, "anchor", encode_sorted(anchors[a:b] - lower[i]),
                               counts[a:b].tobytes(), b"")
                              for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])


def _count_anchors(owner: int, table: pa.Table, frequent: int) -> pa.Table:
    """Two bits per anchor: it is in two strings or more; it is in over ``frequent`` strings."""
    parts = [decode_sorted(x) for x in table.column("hashes").to_pylist()]
    strings = np.frombuffer(b"".join(table.column("extra").to_pylist()), "<u2").astype(np.int64)
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    starts = group_starts(values[order])
    counts = np.add.reduceat(strings[order], starts)
    out = []
    for kind, found in (("anchor", counts > 1), ("frequent", counts > frequent)):
        flags = np.empty(len(values), bool)
        flags[order] = np.repeat(found, np.diff(np.append(starts, len(values))))
        out.append(replies(kind, owner, table, flags, [len(x) for x in parts]))
    return pa.concat_tables(out)


class Candidates:
    """A slice's strings that may repeat: the distinct ones for an index, and the windows
    of those with a frequent anchor."""

    def __init__(self, left, answers, length, bits, owners):
        self.texts = texts_of(left)
        self.strings = s = Strings(self.texts, length, bits)
        order = np.lexsort((s.hash, s.anchor))
        starts = group_starts(s.anchor[order])
        sizes = np.diff(np.append(starts, len(order)))
        anchors = s.anchor[order][starts]
        repeated, frequent = (np.repeat(read_replies(answers, kind, anchors, bits, owners), sizes)
                              for kind in ("anchor", "frequent"))
        # Occurrences in order, and where each distinct string begins among them.
        self.order = order[repeated & ~frequent]
        anchor, hashes = s.anchor[self.order], s.hash[self.order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (hashes[1:] != hashes[:-1])
        self.first = np.flatnonzero(new)
        self.copies = np.diff(np.append(self.first, len(anchor)))
        self.cuts = cuts_of(anchor[self.first], owners, bits)
        self.windows, self.window_hash = self._windows(np.sort(order[frequent]), length)

    def _windows(self, chosen, length):
        s, starts, hashes = self.strings, [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for i in chosen:
            a, b = s.start[i], s.end[i]
            starts.append(np.arange(a, b - length + 1))
            hashes.append(PrefixHash(s.buffer[a:b]).rolling(length))
        return np.concatenate(starts), np.concatenate(hashes)


def _send(slice_id, left, answers, length, bits, owners) -> pa.Table:
    if not left.num_rows:
        return table_of(REQUEST, [])
    c = Candidates(left, answers, length, bits, owners)
    s, rows = c.strings, []
    for owner, (a, b) in enumerate(zip(c.cuts, c.cuts[1:])):
        if a < b:
            own = c.order[c.first[a:b]]
            head = np.concatenate((s.anchor[own], s.hash[own]))
            sizes = (s.end[own] - s.start[own]) * 2 + (c.copies[a:b] > 1)
            text = b"".join(s.buffer[x:y].tobytes() for x, y in zip(s.start[own], s.end[own]))
            rows.append((owner, slice_id, "string", head.tobytes(), sizes.astype("<i4").tobytes(), text))
    distinct, counts = np.unique(c.window_hash, return_counts=True)
    cuts = cuts_of(distinct, owners)
    rows += [(owner, slice_id, "window", distinct[a:b].tobytes(), packed(counts[a:b] > 1), b"")
             for owner, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return table_of(REQUEST, rows)


def _answer(owner: int, table: pa.Table, length: int) -> pa.Table:
    kinds = np.array(table.column("kind").to_pylist())
    out = [table_of(REPLY, [])]
    if (kinds == "string").any():
        out.append(_index_strings(owner, table.filter(pa.array(kinds == "string")), length))
    if (kinds == "window").any():
        out.append(_count_windows(owner, table.filter(pa.array(kinds == "window"))))
    return pa.concat_tables(out)


def _count_windows(owner, table) -> pa.Table:
    parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    sizes = [len(x) for x in parts]
    twice = np.concatenate([unpacked(x, n) for x, n in zip(table.column("extra").to_pylist(), sizes)])
    _, group, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    again = counts > 1
    again[group[twice]] = True
    return replies("window", owner, table, again[group], sizes)


def _index_strings(owner, table, length) -> pa.Table:
    """One bit for each byte of each string: it lies in a match of ``length`` or more."""
    heads = [np.frombuffer(x, np.uint64).reshape(2, -1) for x in table.column("hashes").to_pylist()]
    sizes = [np.frombuffer(x, "<i4").astype(np.int64) for x in table.column("extra").to_pylist()]
    anchor, hashes = np.concatenate(heads, axis=1)
    size = np.concatenate(sizes)
    size, twice = size >> 1, (size & 1).astype(bool)
    text = np.frombuffer(b"".join(table.column("strings").to_pylist()), np.uint8)
    start = np.cumsum(size) - size
    marked = np.zeros(len(text), bool)

    order = np.lexsort((hashes, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    first = np.flatnonzero(new)
    copies = np.diff(np.append(first, len(order)))
    own = order[first]                       # one of each distinct string, by anchor
    repeated = (copies > 1) | np.logical_or.reduceat(twice[order], first)
    # Batches of whole anchors, of about INDEX_BYTES.
    groups = group_starts(anchor[own])
    filled = np.concatenate(([0], np.cumsum(size[own])))[groups] // INDEX_BYTES
    for a, b in _ranges(groups[group_starts(filled)], len(own)):
        batch = own[a:b]
        ends = np.cumsum(size[batch])
        found = long_matches(np.concatenate([text[start[i]:start[i] + size[i]] for i in batch]),
                             ends, length)
        for i, end in zip(batch, ends):
            marked[start[i]:start[i] + size[i]] = found[end - size[i]:end]
    for k in np.flatnonzero(repeated | (copies > 1)):
        i = own[k]
        mask = True if repeated[k] else marked[start[i]:start[i] + size[i]]
        for j in order[first[k]:first[k] + copies[k]]:
            marked[start[j]:start[j] + size[j]] = mask
    return replies("string", owner, table, marked, [int((x >> 1).sum()) for x in sizes])


def _ranges(starts, end):
    return zip(starts, np.append(starts[1:], end))


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; each string ends with a symbol of its own that is
    smaller than any byte."""
    n, strings = len(text), len(ends)
    owner = np.repeat(np.arange(strings), np.diff(ends, prepend=0))
    left = ends[owner] - np.arange(n)
    symbols = np.concatenate((text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)))
    key = np.zeros(n, np.uint64)
    for j in range(7):
        key = (key << np.uint64(9)) | np.where(j < left, symbols[j:j + n], np.uint64(0))
    order = np.argsort(key)
    starts = group_starts(key[order])
    sizes = np.diff(np.append(starts, n))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(starts, sizes)
    active, reach = order[np.repeat(sizes > 1, sizes)], 7
    while len(active):
        ahead = np.minimum(active + reach, n - 1)
        second = np.where(left[active] > reach, rank[ahead] + strings, owner[active])
        base = rank[active]
        pair = base * (n + strings) + second
        order = np.argsort(pair)
        active, pair, base = active[order], pair[order], base[order]
        starts = group_starts(pair)
        sizes = np.diff(np.append(starts, len(pair)))
        old = group_starts(base)
        place = np.arange(len(base)) - np.repeat(old, np.diff(np.append(old, len(base))))
        rank[active] = base + np.repeat(place[starts], sizes)
        active, reach = active[np.repeat(sizes > 1, sizes)], 2 * reach
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes


def long_matches(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which bytes lie in a string of ``length`` bytes that starts at two places or more."""
    suffixes = suffix_order(text, ends)
    before = np.concatenate(([0], text[:-1].astype(np.int64) + 1)) if len(text) else np.zeros(0, np.int64)
    before[ends[:-1]] = 0                     # nothing stands before the start of a string
    transform = before[suffixes]
    # A run of the transform ends where the symbol changes; strings' starts are runs of one.
    heads = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == 0)) + 1
    here, there = suffixes[heads], suffixes[heads - 1]
    end_of = np.repeat(ends, np.diff(ends, prepend=0))
    room = np.minimum(end_of[here] - here, end_of[there] - there)
    prefix = PrefixHash(text)
    fits = np.flatnonzero(room >= length)
    fits = fits[prefix.of(here[fits], here[fits] + length) == prefix.of(there[fits], there[fits] + length)]
    here, there, most = here[fits], there[fits], room[fits]
    match = np.full(len(fits), length)
    while (match < most).any():               # bisect the length of each sampled match
        middle = (match + most + 1) // 2
        same = prefix.of(here, here + middle) == prefix.of(there, there + middle)
        match, most = np.where(same, middle, match), np.where(same, most, middle - 1)
    # Within a run the next position's match is one shorter, so it lies in the sampled one.
    change = np.zeros(len(text) + 1, np.int64)
    for position in (here, there):
        np.add.at(change, position, 1)
        np.add.at(change, position + match, -1)
    return np.cumsum(change)[:-1] > 0


def _cut(left, answers, length, bits, owners) -> pa.Table:
    c = Candidates(left, answers, length, bits, owners)
    s = c.strings
    removed, change = np.zeros(len(s.buffer), bool), np.zeros(len(s.buffer) + 1, np.int64)
    for row in answers.to_pylist():
        if row["kind"] == "string":
            a, b = c.cuts[row["owner"]], c.cuts[row["owner"] + 1]
            own = c.order[c.first[a:b]]
            size = s.end[own] - s.start[own]
            mask = unpacked(row["bits"], int(size.sum()))
            offset = np.cumsum(size) - size
            marked = np.add.reduceat(mask.astype(np.int64), offset)
            whole = c.order[c.first[a]:c.first[b - 1] + c.copies[b - 1]][
                np.repeat(marked == size, c.copies[a:b])]
            np.add.at(change, s.start[whole], 1)
            np.add.at(change, s.end[whole], -1)
            for k in np.flatnonzero((marked > 0) & (marked < size)):
                part = mask[offset[k]:offset[k] + size[k]]
                f = c.first[a + k]
                for i in c.order[f:f + c.copies[a + k]]:
                    removed[s.start[i]:s.end[i]] |= part
    distinct, group = np.unique(c.window_hash, return_inverse=True)
    found = c.windows[read_replies(answers, "window", distinct, 64, owners)[group]]
    np.add.at(change, found, 1)
    np.add.at(change, found + length, -1)
    removed |= np.cumsum(change)[:-1] > 0

    rows, begin = [], 0
    for doc_id, text, end in zip(left.column("doc_id").to_pylist(), c.texts, s.ends):
        gone = removed[begin:end]
        n = int(np.count_nonzero(gone))
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if n else 0
        rows.append((doc_id, len(text), n, spans, s.buffer[begin:end][~gone].tobytes() if n else text))
        begin = end
    return table_of(RESULT, rows)
