"""Encoded vector tiles: box features in, box features out.

Tiles follow the public vector tile encoding (version 2): a tile is a sequence
of ``Layer`` messages (protobuf field 3), each with a name, an extent, a key
table, a value table and its features.  Every feature this package writes is
an axis-aligned box, so a feature is one polygon ring of four corners and its
properties are numeric.  Reading accepts any geometry and keeps its bounding
box, and any numeric property value.

Because a tile is a concatenation of layers, layers are encoded from arrays of
all their features and the tile is joined from its layers' bytes inside the
JVM; Python holds one batch of rows and the layer that it continues.

Files are named ``{tileset}-{z}-{x}-{y}.mvt``.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climagrid.schema import TILE_FEATS, WIDE_COLUMNS
from climagrid.session import ship_package
from climagrid.sources.files import filesystem

POLYGON = 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7
FEATURE_BLOCK = 1 << 16    # features whose bytes are put together at once
FILE_PATTERN = r"^(?:.*/)?([^/]+)-(\d+)-(\d+)-(\d+)\.mvt$"


# ---------------------------------------------------------------- protobuf wire

def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        low = n & 0x7F
        n >>= 7
        if n:
            out.append(low | 0x80)
        else:
            out.append(low)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _delimited(field: int, payload: bytes) -> bytes:
    return _key(field, 2) + _varint(len(payload)) + payload


def _unzigzag(n: int) -> int:
    return (n >> 1) ^ -(n & 1)


def _read_varint(buf: bytes, i: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, i
        shift += 7


def _fields(buf: bytes, start: int = 0, end: int | None = None) -> Iterator[tuple[int, int, object]]:
    """(field, wire type, value) of each field; length-delimited values are (start, end)."""
    i, end = start, len(buf) if end is None else end
    while i < end:
        key, i = _read_varint(buf, i)
        field, wire = key >> 3, key & 7
        if wire == 0:
            value, i = _read_varint(buf, i)
        elif wire == 1:
            value, i = buf[i:i + 8], i + 8
        elif wire == 2:
            n, i = _read_varint(buf, i)
            value, i = (i, i + n), i + n
        elif wire == 5:
            value, i = buf[i:i + 4], i + 4
        else:
            raise ValueError(f"unsupported protobuf wire type {wire}")
        yield field, wire, value


def _unpacked(buf: bytes, span: tuple[int, int]) -> list[int]:
    out, i = [], span[0]
    while i < span[1]:
        v, i = _read_varint(buf, i)
        out.append(v)
    return out


# ---------------------------------------------------------------- encoding

def _varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The varints of numbers below 2**35, one after the other, and the bytes of each."""
    sizes = np.ones(len(numbers), np.int64)
    out = np.empty((len(numbers), 5), np.uint8)
    for i in range(5):
        rest = numbers >> (7 * (i + 1))
        out[:, i] = (numbers >> (7 * i)) & 0x7F | (rest > 0) << 7
        if i < 4:
            sizes += rest > 0
    return out[np.arange(5) < sizes[:, None]], sizes


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each run of values, given where the runs end."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[ends], prepend=0)


def _zigzags(n: np.ndarray) -> np.ndarray:
    return (n << 1) ^ (n >> 63)


def _feature_messages(boxes: np.ndarray, tags: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``Feature`` messages of boxes (rows of x0, y0, x1, y1), and the bytes of each.

    A feature is a sequence of varints throughout: its tags, ``counts`` of them
    for each box, and the ring top-left, top-right, bottom-right, bottom-left.
    With y growing downwards this ring is clockwise, which the encoding
    requires of an exterior ring (positive surveyor's area).
    """
    x0, y0, x1, y1 = boxes.T
    ring = np.zeros((len(boxes), 15), np.int64)
    ring[:, :3] = (3 << 3), POLYGON, (4 << 3) | 2
    ring[:, 4], ring[:, 7], ring[:, 14] = (1 << 3) | MOVE_TO, (3 << 3) | LINE_TO, (1 << 3) | CLOSE_PATH
    for i, n in ((5, x0), (6, y0), (8, x1 - x0), (11, y1 - y0), (12, x0 - x1)):
        ring[:, i] = _zigzags(n)
    ring[:, 3] = _varints(ring[:, 4:].ravel())[1].reshape(-1, 11).sum(axis=1)
    tag_bytes = _sums(_varints(tags)[1], np.cumsum(counts))
    # Fields 2 and 4 with their lengths, and field 3 with the polygon type.
    size = 4 + _varints(tag_bytes)[1] + tag_bytes + _varints(ring[:, 3])[1] + ring[:, 3]

    ends = np.cumsum(19 + counts)
    numbers = np.empty(int(ends[-1]), np.int64)
    head = (ends - 19 - counts)[:, None] + np.arange(4)
    tail = (ends - 15)[:, None] + np.arange(15)
    numbers[head] = np.stack([np.full(len(boxes), 18), size, np.full(len(boxes), 18), tag_bytes], axis=1)
    numbers[tail] = ring
    of_tags = np.ones(len(numbers), bool)
    of_tags[head] = of_tags[tail] = False
    numbers[of_tags] = tags
    data, sizes = _varints(numbers)
    return data.tobytes(), _sums(sizes, ends)


def _shared_table(layer: np.ndarray, codes: np.ndarray, layers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each entry's place in its layer's table of distinct codes, in first-seen order.

    Also the entries that stand for the tables' rows, and where each layer's rows begin.
    """
    width = int(codes.max()) + 1 if len(codes) else 1
    _, first, of = np.unique(layer * width + codes, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    rows = first[order]
    begin = np.searchsorted(layer[rows], np.arange(layers + 1))
    return rank[of] - begin[layer], rows, begin


def encode_layers(names: list[str], extents: list[int], counts: np.ndarray, boxes: np.ndarray,
                  attrs: pa.MapArray) -> list[bytes]:
    """``Layer`` messages, each already framed as field 3 of a tile.

    Layer ``i`` has the next ``counts[i]`` of the boxes (rows of x0, y0, x1, y1)
    with their numeric properties; keys and values are shared through the
    layer's tables in first-seen order.
    """
    layers = len(names)
    offsets = attrs.offsets.to_numpy().astype(np.int64)
    entries = slice(offsets[0], offsets[-1])
    properties = np.diff(offsets)
    layer = np.repeat(np.repeat(np.arange(layers), counts), properties)
    keys = attrs.keys[entries].dictionary_encode()
    key_codes = keys.indices.to_numpy().astype(np.int64)
    values = attrs.items[entries].to_numpy(zero_copy_only=False).astype("<f8")
    key_place, key_rows, key_begin = _shared_table(layer, key_codes, layers)
    value_codes = np.unique(values.view(np.int64), return_inverse=True)[1]
    value_place, value_rows, value_begin = _shared_table(layer, value_codes, layers)

    tags = np.stack([key_place, value_place], axis=1).ravel()
    tag_ends = 2 * (offsets - offsets[0])
    parts, sizes = [], [np.zeros(0, np.int64)]
    for a in range(0, len(boxes), FEATURE_BLOCK):
        b = min(a + FEATURE_BLOCK, len(boxes))
        data, size = _feature_messages(boxes[a:b], tags[tag_ends[a]:tag_ends[b]], 2 * properties[a:b])
        parts.append(data)
        sizes.append(size)
    features = memoryview(b"".join(parts))
    cuts = np.concatenate(([0], _sums(np.concatenate(sizes), np.cumsum(counts)).cumsum()))

    key_messages = [_delimited(3, k.encode("utf-8")) for k in keys.dictionary.to_pylist()]
    value_messages = np.empty((len(value_rows), 11), np.uint8)
    value_messages[:, :3] = (4 << 3) | 2, 9, (3 << 3) | 1
    value_messages[:, 3:] = values[value_rows].view(np.uint8).reshape(-1, 8)
    return [_delimited(3, b"".join((
        _key(15, 0), _varint(2), _delimited(1, names[i].encode("utf-8")), features[cuts[i]:cuts[i + 1]],
        *(key_messages[k] for k in key_codes[key_rows[key_begin[i]:key_begin[i + 1]]]),
        value_messages[value_begin[i]:value_begin[i + 1]].tobytes(), _key(5, 0), _varint(extents[i]))))
        for i in range(layers)]


# ---------------------------------------------------------------- decoding

def _value(buf: bytes, span: tuple[int, int]) -> float | str | None:
    for field, _wire, v in _fields(buf, *span):
        if field == 1:
            return buf[v[0]:v[1]].decode("utf-8")
        if field == 2:
            return struct.unpack("<f", v)[0]
        if field == 3:
            return struct.unpack("<d", v)[0]
        if field in (4, 5):
            return float(v if field == 5 or v < (1 << 63) else v - (1 << 64))
        if field == 6:
            return float(_unzigzag(v))
        if field == 7:
            return float(bool(v))
    return None


def _bbox(commands: list[int]) -> tuple[int, int, int, int] | None:
    """Bounding box of all vertices of a command stream (None if it has none)."""
    x = y = 0
    xs, ys = [], []
    i = 0
    while i < len(commands):
        cmd, count = commands[i] & 7, commands[i] >> 3
        i += 1
        if cmd in (MOVE_TO, LINE_TO):
            for _ in range(count):
                x += _unzigzag(commands[i])
                y += _unzigzag(commands[i + 1])
                i += 2
                xs.append(x)
                ys.append(y)
    if not xs:
        return None
    return min(xs), min(ys), max(xs), max(ys)


def decode_tile(buf: bytes) -> Iterator[tuple[str, int, tuple[int, int, int, int], dict]]:
    """(layer, extent, bbox, properties) of every feature of every layer."""
    for field, _wire, span in _fields(buf):
        if field != 3:
            continue
        name, extent = "", 4096
        keys, values, feats = [], [], []
        for lf, _lw, lv in _fields(buf, *span):
            if lf == 1:
                name = buf[lv[0]:lv[1]].decode("utf-8")
            elif lf == 2:
                feats.append(lv)
            elif lf == 3:
                keys.append(buf[lv[0]:lv[1]].decode("utf-8"))
            elif lf == 4:
                values.append(_value(buf, lv))
            elif lf == 5:
                extent = lv
        for fspan in feats:
            tags: list[int] = []
            geometry: list[int] = []
            for ff, _fw, fv in _fields(buf, *fspan):
                if ff == 2:
                    tags = _unpacked(buf, fv)
                elif ff == 4:
                    geometry = _unpacked(buf, fv)
            box = _bbox(geometry)
            if box is None:
                continue
            props = {keys[tags[j]]: values[tags[j + 1]] for j in range(0, len(tags) - 1, 2)}
            yield name, extent, box, props


# ---------------------------------------------------------------- Spark side

LAYER_BYTES = T.StructType([
    T.StructField("dataset_id", T.IntegerType()),
    T.StructField("tileset", T.StringType()),
    T.StructField("z", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("layer", T.StringType()),
    T.StructField("features", T.LongType()),
    T.StructField("layer_bytes", T.BinaryType()),
])


GROUP = ["tileset", "z", "x", "y", "layer"]


def _changes(batch: pa.RecordBatch, before: pa.RecordBatch | None) -> np.ndarray:
    """The rows of a batch whose (tile, layer) group differs from that of the row before."""
    changed = np.zeros(batch.num_rows, bool)
    for c in GROUP:
        column = batch.column(c)
        if before is not None:
            column = pa.concat_arrays([before.column(c)[-1:], column])
        codes = column.dictionary_encode("encode").indices.to_numpy()
        changed[len(changed) - len(codes) + 1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(changed)


def _encode_groups(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row per (tile, layer) group of some sorted rows."""
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    starts = np.append(0, _changes(rows, None))
    counts = np.diff(np.append(starts, rows.num_rows))
    heads = rows.select(["dataset_id", *GROUP, "extent"]).take(pa.array(starts))
    boxes = np.stack([rows.column(c).to_numpy().astype(np.int64) for c in ("x0", "y0", "x1", "y1")], axis=1)
    encoded = encode_layers(heads.column("layer").to_pylist(), heads.column("extent").to_pylist(), counts,
                            boxes, rows.column("attrs"))
    return pa.RecordBatch.from_arrays(
        [*(heads.column(c) for c in ["dataset_id", *GROUP]), pa.array(counts), pa.array(encoded, pa.binary())],
        schema=_arrow(LAYER_BYTES))


def _encode_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode the (tile, layer) groups of one partition, whose rows arrive sorted by group.

    The groups that end in a batch are encoded together; the rows of its last
    one wait for the next batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = _changes(batch, held[-1] if held else None)
        if len(changes):
            last = int(changes[-1])
            yield _encode_groups([*held, batch[:last]])
            held, batch = [], batch[last:]
        held.append(batch)
    if held:
        yield _encode_groups(held)


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
             T.DoubleType: pa.float64(), T.BinaryType: pa.binary(),
             T.MapType: pa.map_(pa.string(), pa.string())}
    return pa.schema([(f.name, kinds[type(f.dataType)]) for f in schema.fields])


def encode_tiles(features: DataFrame) -> DataFrame:
    """Encoded tiles from box features.

    ``features`` has ``dataset_id, tileset, z, x, y, layer, extent, x0, y0, x1,
    y1`` and ``attrs map<string,double>``.  Rows are hash-partitioned on the
    (tile, layer) group and sorted within each partition, so one pass per
    partition encodes the groups of each Arrow batch together (features in
    pixel order).  The layers of a tile (a few dozen at most) are then concatenated
    in name order by a JVM aggregate.
    """
    ship_package(features.sparkSession)
    cols = ["dataset_id", *GROUP, "extent", "x0", "y0", "x1", "y1", "attrs"]
    layers = (features.select(*cols)
              .repartition(*GROUP)
              .sortWithinPartitions(*GROUP, "y0", "x0", "y1", "x1")
              .mapInArrow(_encode_sorted, LAYER_BYTES))
    parts = F.sort_array(F.collect_list(F.struct("layer", "layer_bytes")))
    tile = F.aggregate(parts, F.lit(b"").cast("binary"),
                       lambda acc, p: F.concat(acc, p["layer_bytes"]))
    return (layers.groupBy("dataset_id", "tileset", "z", "x", "y")
            .agg(F.count(F.lit(1)).alias("layers"), F.sum("features").alias("features"),
                 tile.alias("tile"))
            .withColumn("bytes", F.length("tile")))


def write_tile_files(tiles: DataFrame, out_dir: str) -> None:
    """Write each tile as ``{out_dir}/{tileset}-{z}-{x}-{y}.mvt``.

    Runs on the executors through ``pyarrow.fs`` (local, HDFS or object
    stores).  A file is written under a temporary name and then moved to its
    final name.  A tile's bytes depend only on the tile, so a retried task
    finding its file already there with the same bytes just drops its
    temporary copy; a file with other bytes (from another export) is never
    replaced: the write fails and asks for a new folder.
    """
    from pyarrow import fs as pafs

    ship_package(tiles.sparkSession)
    root = out_dir.rstrip("/")
    rows = tiles.select("tileset", "z", "x", "y", "tile")

    def write_partition(it) -> None:
        fs, base = filesystem(root)
        fs.create_dir(base, recursive=True)
        for r in it:
            final = f"{base}/{r.tileset}-{r.z}-{r.x}-{r.y}.mvt"
            data = bytes(r.tile)
            tmp = f"{final}.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(tmp) as out:
                out.write(data)
            if fs.get_file_info(final).type != pafs.FileType.NotFound:
                with fs.open_input_stream(final) as existing:
                    same = existing.read() == data
                fs.delete_file(tmp)
                if not same:
                    raise FileExistsError(f"{final} holds another tile; write to a new folder")
                continue
            fs.move(tmp, final)

    rows.foreachPartition(write_partition)


# A decoded feature: the columns of ``tile_feats`` and every other property as text.
DECODED = T.StructType(TILE_FEATS.fields + [T.StructField("other", T.MapType(T.StringType(), T.StringType()))])


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.name for f in DECODED.fields]
    for batch in batches:
        cols: dict[str, list] = {n: [] for n in names}
        for r in batch.to_pylist():
            for layer, extent, (x0, y0, x1, y1), props in decode_tile(r["tile"]):
                for n, v in (("tileset", r["tileset"]), ("z", r["z"]), ("x", r["x"]),
                             ("y", r["y"]), ("layer", layer), ("extent", extent),
                             ("x0", x0), ("y0", y0), ("x1", x1), ("y1", y1)):
                    cols[n].append(v)
                values = {c: props.pop(c) for c in WIDE_COLUMNS if isinstance(props.get(c), float)}
                for c in WIDE_COLUMNS:
                    cols[c].append(values.get(c))
                cols["other"].append([(k, str(v)) for k, v in props.items() if v is not None])
        yield pa.RecordBatch.from_pydict(cols, schema=_arrow(DECODED))


def decode_tiles(tiles: DataFrame) -> DataFrame:
    """One row per feature (``DECODED`` layout) from ``tileset, z, x, y, tile`` rows.

    The bounding box is taken over all vertices; the 18 scenario attributes
    are read by name, NULL where a feature lacks them.  Any other property,
    such as a place name, is in the map ``other``.
    """
    ship_package(tiles.sparkSession)
    return (tiles.select("tileset", F.col("z").cast("int"), F.col("x").cast("int"),
                         F.col("y").cast("int"), "tile")
            .mapInArrow(_decode_batches, DECODED))


def read_tile_files(spark: SparkSession, path: str) -> DataFrame:
    """Features of every ``{tileset}-{z}-{x}-{y}.mvt`` file under ``path``, read by Spark's
    binary file source."""
    return tile_file_features(spark.read.format("binaryFile").option("pathGlobFilter", "*.mvt")
                              .option("recursiveFileLookup", "true").load(path))


def tile_file_features(files: DataFrame) -> DataFrame:
    """Features of tile files given as rows of ``path`` and ``content``.

    The tile address comes from the file name, so a misnamed file yields NULL
    coordinates rather than being silently attributed.
    """
    p = F.col("path")
    named = files.select(
        F.regexp_extract(p, FILE_PATTERN, 1).alias("tileset"),
        F.regexp_extract(p, FILE_PATTERN, 2).try_cast("int").alias("z"),
        F.regexp_extract(p, FILE_PATTERN, 3).try_cast("int").alias("x"),
        F.regexp_extract(p, FILE_PATTERN, 4).try_cast("int").alias("y"),
        F.col("content").alias("tile"))
    return decode_tiles(named)
