"""Gridded NetCDF files (classic, 64-bit offset and 64-bit data formats) as tables.

A classic-format file is a header followed by each variable's values stored
contiguously, big-endian, in row-major order of its dimensions (record
variables interleave one record at a time).  That makes any run of leading
indices one byte range, so a file is read as many independent slabs:

1. Spark lists the files (names, sizes and times only; no content is read).
2. A task per batch of files reads each header and plans its slabs, each a
   range of flat indices of at most ``slab_cells`` cells.
3. The slabs are spread round-robin over tasks, and each task reads its byte
   ranges with ranged reads and turns them into Arrow batches: one row per
   index tuple, coordinate values for the dimensions, the fill value and
   ``missing_value`` as NULL, and ``scale_factor`` / ``add_offset`` applied.

No file is ever read whole by one task, and the driver reads nothing.  Files
in the HDF5-based NetCDF-4 format are reported as unsupported.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climagrid.session import ship_package
from climagrid.sources.files import filesystem

# Type codes of the format: numpy type (big-endian) and default fill value.
NC_TYPES = {
    1: ("byte", ">i1", -127),
    2: ("char", "S1", b"\x00"),
    3: ("short", ">i2", -32767),
    4: ("int", ">i4", -2147483647),
    5: ("float", ">f4", 9.9692099683868690e36),
    6: ("double", ">f8", 9.9692099683868690e36),
    7: ("ubyte", ">u1", 255),
    8: ("ushort", ">u2", 65535),
    9: ("uint", ">u4", 4294967295),
    10: ("int64", ">i8", -9223372036854775806),
    11: ("uint64", ">u8", 18446744073709551614),
}
FORMATS = {1: "classic", 2: "64-bit offset", 5: "64-bit data"}
TAG_DIMENSION, TAG_VARIABLE, TAG_ATTRIBUTE = 10, 11, 12
HEADER_CHUNK = 1 << 16


class UnsupportedFile(ValueError):
    """The file is not in one of the classic NetCDF formats."""


@dataclass
class Variable:
    name: str
    dims: list[str]
    shape: list[int]
    nc_type: int
    attrs: dict
    vsize: int
    begin: int
    is_record: bool

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(NC_TYPES[self.nc_type][1])


@dataclass
class Header:
    version: int
    numrecs: int
    dims: dict[str, int]
    record_dim: str | None
    attrs: dict
    variables: dict[str, Variable] = field(default_factory=dict)
    record_size: int = 0


class _Cursor:
    """Reads header fields, fetching more bytes from the file as needed."""

    def __init__(self, fetch, version: int, first: bytes):
        self.fetch, self.buf, self.pos = fetch, first, 4
        self.size_bytes = 8 if version == 5 else 4
        self.offset_bytes = 4 if version == 1 else 8

    def take(self, n: int) -> bytes:
        while self.pos + n > len(self.buf):
            more = self.fetch(len(self.buf), max(HEADER_CHUNK, n))
            if not more:
                raise UnsupportedFile("header runs past the end of the file")
            self.buf += more
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def int32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def size(self) -> int:
        return struct.unpack(">q" if self.size_bytes == 8 else ">I", self.take(self.size_bytes))[0]

    def offset(self) -> int:
        return struct.unpack(">q" if self.offset_bytes == 8 else ">I",
                             self.take(self.offset_bytes))[0]

    def name(self) -> str:
        n = self.size()
        text = self.take(n).decode("utf-8")
        self.take((-n) % 4)
        return text

    def values(self, nc_type: int, n: int):
        if nc_type not in NC_TYPES:
            raise UnsupportedFile(f"unknown value type {nc_type}")
        dt = np.dtype(NC_TYPES[nc_type][1])
        raw = self.take(n * dt.itemsize)
        self.take((-(n * dt.itemsize)) % 4)
        if nc_type == 2:
            return raw.rstrip(b"\x00").decode("utf-8", errors="replace")
        arr = np.frombuffer(raw, dtype=dt)
        return arr[0].item() if n == 1 else arr.tolist()

    def attributes(self) -> dict:
        tag, n = self.int32(), self.size()
        if tag not in (0, TAG_ATTRIBUTE):
            raise UnsupportedFile("malformed attribute list")
        out = {}
        for _ in range(n):
            name = self.name()
            nc_type = self.int32()
            out[name] = self.values(nc_type, self.size())
        return out


def parse_header(fetch) -> Header:
    """Header of a classic-format file; ``fetch(offset, n)`` returns file bytes."""
    first = fetch(0, HEADER_CHUNK)
    if first[:4] == b"\x89HDF":
        raise UnsupportedFile("NetCDF-4 (HDF5) files are not supported")
    if first[:3] != b"CDF" or first[3] not in FORMATS:
        raise UnsupportedFile("not a NetCDF classic-format file")
    version = first[3]
    cur = _Cursor(fetch, version, first)
    numrecs = cur.size()
    _tag, n = cur.int32(), cur.size()
    dims: list[tuple[str, int]] = [(cur.name(), cur.size()) for _ in range(n)]
    record_dim = next((d for d, length in dims if length == 0), None)
    dim_sizes = {d: (numrecs if length == 0 else length) for d, length in dims}
    header = Header(version, numrecs, dim_sizes, record_dim, cur.attributes())
    _tag, n = cur.int32(), cur.size()
    for _ in range(n):
        name = cur.name()
        ndims = cur.size()
        ids = [cur.size() for _ in range(ndims)]
        attrs = cur.attributes()
        nc_type = cur.int32()
        vsize = cur.size()
        begin = cur.offset()
        names = [dims[i][0] for i in ids]
        header.variables[name] = Variable(
            name, names, [dim_sizes[d] for d in names], nc_type, attrs, vsize, begin,
            bool(names) and names[0] == record_dim)
    record_vars = [v for v in header.variables.values() if v.is_record]
    if len(record_vars) == 1:
        v = record_vars[0]
        header.record_size = int(np.prod(v.shape[1:], dtype=np.int64)) * v.dtype.itemsize
    else:
        header.record_size = sum(v.vsize for v in record_vars)
    return header


def _ranged_reader(path: str):
    fs, inner = filesystem(path)
    handle = fs.open_input_file(inner)

    def fetch(offset: int, n: int) -> bytes:
        return handle.read_at(n, offset) if offset < handle.size() else b""

    return handle, fetch


def read_flat(fetch, header: Header, var: Variable, start: int, stop: int) -> np.ndarray:
    """Values at flat indices ``[start, stop)`` of ``var`` in native byte order."""
    item = var.dtype.itemsize
    if not var.is_record:
        raw = fetch(var.begin + start * item, (stop - start) * item)
        return np.frombuffer(raw, dtype=var.dtype).astype(var.dtype.newbyteorder("="))
    per_record = int(np.prod(var.shape[1:], dtype=np.int64))
    pieces = []
    pos = start
    while pos < stop:
        rec, within = divmod(pos, per_record)
        end = min(stop, (rec + 1) * per_record)
        offset = var.begin + rec * header.record_size + within * item
        pieces.append(np.frombuffer(fetch(offset, (end - pos) * item), dtype=var.dtype))
        pos = end
    return np.concatenate(pieces).astype(var.dtype.newbyteorder("="))


def unpack(values: np.ndarray, var: Variable) -> np.ndarray:
    """As float64 with fill and missing values set to NaN and packing undone."""
    out = values.astype(np.float64)
    fill = var.attrs.get("_FillValue", NC_TYPES[var.nc_type][2])
    missing = var.attrs.get("missing_value")
    bad = np.isnan(out)
    for marker in [fill] + (missing if isinstance(missing, list) else [missing]):
        if isinstance(marker, (int, float)):
            bad |= values == marker
    out[bad] = np.nan
    scale = var.attrs.get("scale_factor")
    offset = var.attrs.get("add_offset")
    if isinstance(scale, (int, float)):
        out *= scale
    if isinstance(offset, (int, float)):
        out += offset
    return out


# ---------------------------------------------------------------- Spark jobs

LISTING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
])

SLAB = T.StructType(LISTING.fields + [
    T.StructField("start", T.LongType()),
    T.StructField("stop", T.LongType()),
])

METADATA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("global_attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("dimensions", T.MapType(T.StringType(), T.LongType())),
    T.StructField("record_dimension", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("variable_dimensions", T.ArrayType(T.StringType())),
    T.StructField("type", T.StringType()),
    T.StructField("long_name", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])


def list_grid_files(spark: SparkSession, path: str, pattern: str = "*.nc") -> DataFrame:
    """Files under ``path`` matching ``pattern``, named relative to ``path``.

    Only the listing is read: the binary file source skips file content when
    the content column is not selected.  The modification time stands for the
    delivery time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path)
             .select("path", "modificationTime"))
    root = path.rstrip("/")
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(_without_scheme(root)) + "/", "")
    return files.select("path", relative.alias("source_file"),
                        F.col("modificationTime").alias("delivered_at"))


def _without_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def _attr_text(value) -> str:
    if isinstance(value, list):
        return ",".join(repr(v) for v in value)
    return value if isinstance(value, str) else repr(value)


def _metadata_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for f in batch.to_pylist():
            handle, fetch = _ranged_reader(f["path"])
            try:
                h = parse_header(fetch)
            finally:
                handle.close()
            gattrs = {k: _attr_text(v) for k, v in h.attrs.items()}
            for v in h.variables.values():
                rows.append({
                    "source_file": f["source_file"],
                    "slug": PurePosixPath(f["source_file"]).stem,
                    "format": FORMATS[h.version],
                    "global_attributes": list(gattrs.items()),
                    "dimensions": list(h.dims.items()),
                    "record_dimension": h.record_dim,
                    "variable": v.name,
                    "variable_dimensions": v.dims,
                    "type": NC_TYPES[v.nc_type][0],
                    "long_name": _attr_text(v.attrs["long_name"]) if "long_name" in v.attrs else None,
                    "units": _attr_text(v.attrs["units"]) if "units" in v.attrs else None,
                    "attributes": [(k, _attr_text(x)) for k, x in v.attrs.items()],
                })
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow(METADATA))


def read_grid_metadata(spark: SparkSession, path: str, pattern: str = "*.nc") -> DataFrame:
    """One row per file and variable: global attributes, dimensions and the variable's
    dimensions, type, long name, units and attributes.  Only headers are read."""
    ship_package(spark)
    return list_grid_files(spark, path, pattern).mapInArrow(_metadata_batches, METADATA)


def _data_variables(h: Header, variables: list[str] | None) -> list[Variable]:
    coords = {d for d in h.dims}
    if variables is None:
        return [v for v in h.variables.values() if v.name not in coords and v.dims]
    return [h.variables[n] for n in variables if n in h.variables]


def _check_shape(vars_: list[Variable], path: str) -> tuple[list[str], list[int]]:
    if not vars_:
        return [], []
    dims = vars_[0].dims
    for v in vars_[1:]:
        if v.dims != dims:
            raise ValueError(f"{path}: variables {vars_[0].name} and {v.name} have different "
                             f"dimensions {dims} and {v.dims}")
    return dims, vars_[0].shape


def _axis(fetch, h: Header, dim: str, size: int) -> np.ndarray:
    """Coordinate values along ``dim`` (the index when there is no coordinate variable).

    Some writers leave the coordinates of an unlimited dimension in their machine's byte order.
    They read as numbers too small for any coordinate, and are turned round.
    """
    coord = h.variables.get(dim)
    if coord is not None and coord.dims == [dim]:
        values = read_flat(fetch, h, coord, 0, coord.shape[0])
        if values.dtype.kind == "f" and 0 < np.abs(values).max(initial=0) < np.finfo(values.dtype).tiny:
            values = values.byteswap()
        return unpack(values, coord)
    return np.arange(size, dtype=np.float64)


def _index_span(start: int, stop: int, shape: list[int], k: int) -> tuple[int, int] | None:
    """Indices along dimension ``k`` that flat cells ``[start, stop)`` can touch.

    ``None`` means every index: the range wraps past the end of dimension ``k``.
    """
    block = int(np.prod(shape[k + 1:], dtype=np.int64))
    outer = block * shape[k]
    if stop - start >= outer or start // outer != (stop - 1) // outer:
        return None
    return (start // block) % shape[k], ((stop - 1) // block) % shape[k]


def plan_slabs(files: DataFrame, variables: list[str] | None, slab_cells: int,
               bounds: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Flat index ranges of at most ``slab_cells`` cells per file (headers only).

    With ``bounds`` (inclusive coordinate ranges per dimension), a slab that
    cannot hold a cell inside every bound is left out, so a regional read
    skips the byte ranges of the rest of the globe.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for f in batch.to_pylist():
                handle, fetch = _ranged_reader(f["path"])
                try:
                    h = parse_header(fetch)
                    dims, shape = _check_shape(_data_variables(h, variables), f["path"])
                    masks = {}
                    for d, (lo, hi) in (bounds or {}).items():
                        if d in dims:
                            k = dims.index(d)
                            axis = _axis(fetch, h, d, shape[k])
                            masks[k] = (axis >= lo) & (axis <= hi)
                finally:
                    handle.close()
                if any(not m.any() for m in masks.values()):
                    continue
                total = int(np.prod(shape, dtype=np.int64)) if shape else 0
                for start in range(0, total, slab_cells):
                    stop = min(total, start + slab_cells)
                    spans = {k: _index_span(start, stop, shape, k) for k in masks}
                    if any(span is not None and not masks[k][span[0]:span[1] + 1].any()
                           for k, span in spans.items()):
                        continue
                    rows.append({**f, "start": start, "stop": stop})
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow(SLAB))

    ship_package(files.sparkSession)
    return files.mapInArrow(plan, SLAB)


def grid_schema(dims: list[str], variables: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("source_file", T.StringType()),
         T.StructField("delivered_at", T.TimestampType())]
        + [T.StructField(d, T.DoubleType()) for d in dims]
        + [T.StructField(v, T.DoubleType()) for v in variables])


def _read_slabs(dims: list[str], variables: list[str] | None, schema: T.StructType):
    out_vars = [f.name for f in schema.fields[2 + len(dims):]]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        try:
            for batch in batches:
                for s in batch.to_pylist():
                    path = s["path"]
                    if current is None or current[0] != path:
                        if current is not None:
                            current[1].close()
                        handle, fetch = _ranged_reader(path)
                        current = (path, handle, fetch, parse_header(fetch))
                    _path, _handle, fetch, h = current
                    yield _slab_batch(s, fetch, h, dims, variables, out_vars, schema)
        finally:
            if current is not None:
                current[1].close()

    return read


def _slab_batch(s: dict, fetch, h: Header, dims: list[str], variables: list[str] | None,
                out_vars: list[str], schema: T.StructType) -> pa.RecordBatch:
    present = _data_variables(h, variables)
    file_dims, shape = _check_shape(present, s["path"])
    start, stop = s["start"], s["stop"]
    idx = np.unravel_index(np.arange(start, stop, dtype=np.int64), shape)
    cols = {"source_file": pa.array([s["source_file"]] * (stop - start)),
            "delivered_at": pa.array([s["delivered_at"]] * (stop - start),
                                     type=pa.timestamp("us", tz="UTC"))}
    for d in dims:
        if d not in file_dims:
            cols[d] = pa.nulls(stop - start, pa.float64())
            continue
        k = file_dims.index(d)
        cols[d] = pa.array(_axis(fetch, h, d, shape[k])[idx[k]], from_pandas=True)
    by_name = {v.name: v for v in present}
    for name in out_vars:
        v = by_name.get(name)
        if v is None:
            cols[name] = pa.nulls(stop - start, pa.float64())
        else:
            cols[name] = pa.array(unpack(read_flat(fetch, h, v, start, stop), v),
                                  from_pandas=True)
    return pa.RecordBatch.from_pydict(cols, schema=_arrow(schema))


def read_grid_files(spark: SparkSession, path: str, dims: list[str], variables: list[str],
                    slab_cells: int = 1 << 18, pattern: str = "*.nc",
                    max_partitions: int | None = None,
                    bounds: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """One row per index tuple of every file under ``path``.

    Columns: ``source_file`` (relative to ``path``), ``delivered_at`` (file
    time), one double per dimension in ``dims`` holding its coordinate value
    (the index when a file has no coordinate variable) and one double per
    variable in ``variables``; a file lacking a dimension or variable gives
    NULLs there.  Missing values (fill, ``missing_value``, NaN) are NULL.
    The requested variables present in a file must share its dimensions.

    Slabs (one small row each) are counted, then dealt round-robin over at
    most ``max_partitions`` tasks (default: four per core of the cluster).
    ``bounds`` maps dimensions to inclusive coordinate ranges: slabs outside
    them are never read, and the rows read are filtered to them exactly.
    """
    ship_package(spark)
    files = list_grid_files(spark, path, pattern)
    slabs = plan_slabs(files, variables, slab_cells, bounds)
    n = slabs.count()
    schema = grid_schema(dims, variables)
    limit = max_partitions or 4 * spark.sparkContext.defaultParallelism
    spread = slabs.repartition(max(1, min(n, limit))) if n > 1 else slabs
    out = spread.mapInArrow(_read_slabs(dims, variables, schema), schema)
    for d, (lo, hi) in (bounds or {}).items():
        if d in dims:
            out = out.where(F.col(d).between(lo, hi))
    return out


def _arrow(schema: T.StructType) -> pa.Schema:
    def conv(dt):
        if isinstance(dt, T.StringType):
            return pa.string()
        if isinstance(dt, T.LongType):
            return pa.int64()
        if isinstance(dt, T.DoubleType):
            return pa.float64()
        if isinstance(dt, T.TimestampType):
            return pa.timestamp("us", tz="UTC")
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        if isinstance(dt, T.MapType):
            return pa.map_(conv(dt.keyType), conv(dt.valueType))
        raise TypeError(dt)
    return pa.schema([(f.name, conv(f.dataType)) for f in schema.fields])
