"""Reading classic-format NetCDF files, from a file assembled field by field in the test."""

import struct

import numpy as np
import pytest

from climagrid.session import run_dir
from climagrid.sources import netcdf
from climagrid.sources.files import filesystem


def _name(text):
    raw = text.encode()
    return struct.pack(">i", len(raw)) + raw + b"\x00" * ((-len(raw)) % 4)


def _attr(name, code, raw, n):
    return _name(name) + struct.pack(">ii", code, n) + raw + b"\x00" * ((-len(raw)) % 4)


def classic_file():
    """Classic format (4-byte offsets): record dimension ``time`` with two records,
    ``y`` = 2 and ``x`` = 3; a packed short variable with a fill value; two record
    variables, so records interleave."""
    dims = struct.pack(">ii", 10, 3) + _name("time") + struct.pack(">i", 0) \
        + _name("y") + struct.pack(">i", 2) + _name("x") + struct.pack(">i", 3)
    gatts = struct.pack(">ii", 12, 1) + _attr("title", 2, b"made up for the test", 20)
    packed_atts = (struct.pack(">ii", 12, 3)
                   + _attr("scale_factor", 6, struct.pack(">d", 0.5), 1)
                   + _attr("add_offset", 6, struct.pack(">d", 10.0), 1)
                   + _attr("_FillValue", 3, struct.pack(">h", -1), 1))
    no_atts = struct.pack(">ii", 0, 0)
    # (name, dim ids, attributes, type, vsize, data)
    fixed = [("y", [1], no_atts, 6, 16, struct.pack(">2d", 10.0, 20.0)),
             ("x", [2], no_atts, 5, 12, struct.pack(">3f", 1.0, 2.0, 3.0)),
             ("packed", [1, 2], packed_atts, 3, 12, struct.pack(">6h", 0, 1, 2, -1, 4, 6))]
    records = [("rec_a", [0, 2], no_atts, 4, 12), ("rec_b", [0], no_atts, 6, 8)]
    rec_data = [struct.pack(">3i", 1, 2, 3) + struct.pack(">d", 7.5),
                struct.pack(">3i", 4, 5, 6) + struct.pack(">d", 8.5)]

    def var_block(begins):
        out = struct.pack(">ii", 11, len(fixed) + len(records))
        for (name, ids, atts, code, vsize, *_), b in zip(fixed + records, begins):
            out += (_name(name) + struct.pack(">i", len(ids))
                    + b"".join(struct.pack(">i", i) for i in ids)
                    + atts + struct.pack(">iii", code, vsize, b))
        return out

    head = b"CDF\x01" + struct.pack(">i", 2) + dims + gatts
    size = len(head) + len(var_block([0] * 5))
    begins, pos = [], size
    for v in fixed:
        begins.append(pos)
        pos += v[4]
    begins += [pos, pos + 12]
    return head + var_block(begins) + b"".join(v[5] for v in fixed) + b"".join(rec_data)


@pytest.fixture(scope="module")
def folder(spark):
    root = f"{run_dir(spark, 'netcdf_test')}/files"
    fs, base = filesystem(f"{root}/sub/made_up.nc")
    fs.create_dir(base.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(base) as out:
        out.write(classic_file())
    return root


def test_header():
    data = classic_file()
    h = netcdf.parse_header(lambda off, n: data[off:off + n])
    assert h.version == 1 and h.numrecs == 2 and h.record_dim == "time"
    assert h.dims == {"time": 2, "y": 2, "x": 3}
    assert h.attrs == {"title": "made up for the test"}
    assert h.variables["packed"].attrs == {"scale_factor": 0.5, "add_offset": 10.0,
                                           "_FillValue": -1}
    assert h.record_size == 20


def test_not_classic_is_refused():
    with pytest.raises(netcdf.UnsupportedFile):
        netcdf.parse_header(lambda off, n: b"\x89HDF\r\n\x1a\n"[off:off + n])


def test_packed_fill_and_coordinates(spark, folder):
    df = netcdf.read_grid_files(spark, folder, ["y", "x"], ["packed", "absent"], slab_cells=4)
    got = sorted((r.y, r.x, r.packed, r.absent, r.source_file) for r in df.collect())
    assert got == [(10.0, 1.0, 10.0, None, "sub/made_up.nc"),
                   (10.0, 2.0, 10.5, None, "sub/made_up.nc"),
                   (10.0, 3.0, 11.0, None, "sub/made_up.nc"),
                   (20.0, 1.0, None, None, "sub/made_up.nc"),
                   (20.0, 2.0, 12.0, None, "sub/made_up.nc"),
                   (20.0, 3.0, 13.0, None, "sub/made_up.nc")]


def test_record_variables_interleave(spark, folder):
    a = netcdf.read_grid_files(spark, folder, ["time", "x"], ["rec_a"], slab_cells=2)
    assert sorted((r.time, r.x, r.rec_a) for r in a.collect()) == [
        (0.0, 1.0, 1.0), (0.0, 2.0, 2.0), (0.0, 3.0, 3.0),
        (1.0, 1.0, 4.0), (1.0, 2.0, 5.0), (1.0, 3.0, 6.0)]
    b = netcdf.read_grid_files(spark, folder, ["time"], ["rec_b"])
    assert sorted((r.time, r.rec_b) for r in b.collect()) == [(0.0, 7.5), (1.0, 8.5)]


def test_metadata(spark, folder):
    rows = {r.variable: r for r in netcdf.read_grid_metadata(spark, folder).collect()}
    assert set(rows) == {"y", "x", "packed", "rec_a", "rec_b"}
    p = rows["packed"]
    assert (p.slug, p.format, p.record_dimension, p.type) == ("made_up", "classic", "time", "short")
    assert p.variable_dimensions == ["y", "x"]
    assert dict(p.dimensions) == {"time": 2, "y": 2, "x": 3}
    assert dict(p.global_attributes) == {"title": "made up for the test"}
    assert dict(p.attributes)["scale_factor"] == "0.5"


def test_unpack_keeps_sentinels():
    var = netcdf.Variable("v", ["x"], [4], 6, {"_FillValue": 1e30}, 32, 0, False)
    got = netcdf.unpack(np.array([-99999.0, 1e30, np.nan, -88888.0]), var)
    assert got[0] == -99999.0 and np.isnan(got[1]) and np.isnan(got[2]) and got[3] == -88888.0


def test_bounds_skip_slabs_and_filter_rows(spark, folder):
    files = netcdf.list_grid_files(spark, folder)
    all_slabs = netcdf.plan_slabs(files, ["packed"], 3).count()
    kept = netcdf.plan_slabs(files, ["packed"], 3, {"y": (15.0, 25.0)}).count()
    assert (all_slabs, kept) == (2, 1)
    assert netcdf.plan_slabs(files, ["packed"], 3, {"y": (30.0, 40.0)}).count() == 0
    df = netcdf.read_grid_files(spark, folder, ["y", "x"], ["packed"], slab_cells=2,
                                bounds={"y": (15.0, 25.0), "x": (2.0, 3.0)})
    assert sorted((r.y, r.x, r.packed) for r in df.collect()) == [(20.0, 2.0, 12.0),
                                                                  (20.0, 3.0, 13.0)]


def test_index_span():
    # shape (2, 3): flat cells 0..5; dimension 0 is the row, 1 the column.
    assert netcdf._index_span(0, 3, [2, 3], 0) == (0, 0)
    assert netcdf._index_span(2, 4, [2, 3], 0) == (0, 1)
    assert netcdf._index_span(1, 3, [2, 3], 1) == (1, 2)
    assert netcdf._index_span(2, 4, [2, 3], 1) is None
