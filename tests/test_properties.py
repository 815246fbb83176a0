"""Properties that must hold for any input: checked on generated rows."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from climagrid.operators import geometry as geo
from climagrid.operators import scenarios as sc
from climagrid.operators import tiling as tl
from climagrid.schema import SCENARIOS, STEM_OF

SLOW = settings(max_examples=3, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

# Regional lattice indices: column 0..1799 (lon -179.8 + 0.2 i), row 0..900 (lat -90 + 0.2 j).
cells_st = st.lists(st.tuples(st.integers(0, 1799), st.integers(0, 900)),
                    min_size=1, max_size=60, unique=True)


def _cells(spark, idx):
    rows = [("RCM", round(-179.8 + 0.2 * i, 1), round(-90.0 + 0.2 * j, 1)) for i, j in idx]
    return geo.build_cells(spark.createDataFrame(rows, "grid string, lon double, lat double"))


@SLOW
@given(cells_st)
def test_split_boxes_keep_area_and_stay_in_range(spark, idx):
    cells = _cells(spark, idx)
    parts = geo.split_antimeridian(cells, clamp_lat=1000.0)
    width = parts.groupBy("coordinate_hash").agg(F.sum(F.col("east") - F.col("west")).alias("w"))
    got = {r.coordinate_hash: r.w for r in width.collect()}
    want = {r.coordinate_hash: r.east - r.west for r in cells.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert parts.where((F.col("west") < -180) | (F.col("east") > 180)).count() == 0


@SLOW
@given(st.lists(st.tuples(st.integers(0, 1799), st.integers(30, 870)),
                min_size=1, max_size=60, unique=True))
def test_cell_centre_survives_tiling(spark, idx):
    """Features not clipped by their tile give back the cell centre to a tenth."""
    cells = _cells(spark, idx)
    geom = tl.tile_geometry(tl.tile_cover(cells))
    inner = geom.where((F.col("x0") > 0) & (F.col("y0") > 0) & (F.col("x1") < 4096)
                       & (F.col("y1") < 4096))
    # The cell key rides in the layer column, which positions keep.
    feats = inner.select(F.lit("t").alias("tileset"), "z", "x", "y",
                         F.col("coordinate_hash").alias("layer"), F.lit(4096).alias("extent"),
                         "x0", "y0", "x1", "y1")
    pos = tl.tile_feature_position(feats).join(
        cells.select(F.col("coordinate_hash").alias("layer"), "lon", "lat")
        .withColumnRenamed("lon", "c_lon").withColumnRenamed("lat", "c_lat"), "layer")
    assert pos.count() >= 1
    bad = pos.where((F.col("lon_tenths") != F.round(F.col("c_lon") * 10).cast("int"))
                    | (F.col("lat_tenths") != F.round(F.col("c_lat") * 10).cast("int")))
    assert bad.count() == 0


values_st = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40), st.sampled_from(SCENARIOS),
              st.one_of(st.none(), st.integers(-99999, 99999))),
    min_size=1, max_size=80, unique_by=lambda t: (t[0], t[1], t[2]))


@SLOW
@given(values_st)
def test_pivot_then_unpivot_gives_the_facts_back(spark, rows):
    facts = spark.createDataFrame(
        [(d, f"c{c}", s, None if v is None else Decimal(v) / 10,
          None if v is None else Decimal(v) / 10, None) for d, c, s, v in rows],
        "dataset_id int, coordinate_hash string, warming_scenario string, "
        "low_value decimal(6,1), mid_value decimal(6,1), high_value decimal(6,1)")
    wide = sc.pivot_scenarios_max(facts)
    long = wide.select("dataset_id", "coordinate_hash", F.inline(F.array(*[
        F.struct(F.lit(s).alias("warming_scenario"),
                 F.col(f"data_{STEM_OF[s]}_low").alias("low_value"),
                 F.col(f"data_{STEM_OF[s]}_mid").alias("mid_value"))
        for s in SCENARIOS])))
    got = {(r.dataset_id, r.coordinate_hash, r.warming_scenario): (r.low_value, r.mid_value)
           for r in long.collect() if (r.dataset_id, r.coordinate_hash, r.warming_scenario)
           in {(d, f"c{c}", s) for d, c, s, _ in rows}}
    want = {(d, f"c{c}", s): ((None, None) if v is None else (Decimal(v) / 10, Decimal(v) / 10))
            for d, c, s, v in rows}
    assert got == want



def _checksum_parts(spark, tables, feats):
    """Latitude comparison of ``feats`` against the source lines, and the matched features."""
    from climagrid.operators import reconcile as rc
    from climagrid.sources.tables import read_table

    scanned = rc.source_csv_scan(read_table(spark, tables, "source_lines"),
                                 read_table(spark, tables, "dataset_catalog"))
    in_tiles = rc.bbox_filter(scanned.select("file_key", "line_no", "dataset_id", "lon", "lat"),
                              feats)
    kept = rc.coverage_semi_join(tl.tile_feature_position(feats), in_tiles)
    return rc.compare_zonal_means(rc.zonal_sides(in_tiles, scanned, kept)), kept


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10**6), st.sampled_from([1.0, -1.0, 0.5, 1e-3]))
def test_seeded_corruption_is_reported(spark, sf01, pick, delta):
    """Changing one matched tile value at a passing latitude makes that latitude fail."""
    from climagrid.sources.tables import read_table

    key = ["tileset", "z", "x", "y", "lat_tenths"]
    # Each feature carries its row number in the layer name, which positions keep.
    feats = read_table(spark, sf01, "tile_feats")
    numbered = feats.withColumn("layer", F.concat_ws("#", F.col("layer"), F.monotonically_increasing_id()))
    numbered = spark.createDataFrame(numbered.collect(), numbered.schema)
    status, kept = _checksum_parts(spark, sf01, numbered)
    candidates = (kept.join(status.where("status = 'ok'").select(*key), key)
                  .where(F.col("data_2c_mid").isNotNull() & ~F.isnan("data_2c_mid"))
                  .select("layer", *key).orderBy("layer").collect())
    assert candidates
    target = candidates[pick % len(candidates)]
    corrupted = numbered.withColumn(
        "data_2c_mid", F.when(F.col("layer") == target["layer"], F.col("data_2c_mid") + delta)
        .otherwise(F.col("data_2c_mid")))
    after, _kept = _checksum_parts(spark, sf01, corrupted)
    row = after.where(" AND ".join(f"{k} = {target[k]!r}" if isinstance(target[k], str)
                                   else f"{k} = {target[k]}" for k in key)).first()
    assert row["status"] == "mismatch"
