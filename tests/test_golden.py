"""Worked cases for the column functions and operators, on rows built in the test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from climagrid.functions import keys, text, tiles, values
from climagrid.operators import enrich, geometry, ingest, maintenance, scenarios, tiling

D = Decimal


def one_col(spark, data, schema, expr):
    df = spark.createDataFrame(data, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_cell_hash_golden_values(spark):
    df = spark.createDataFrame(
        [("RCM", -179.0, 20.2), ("RCM", -0.0, 0.0), ("RCM", 180.0, -90.0), ("GCM", -179.25, 89.25),
         ("RCM", -179.8000030517578, 20.200000762939453)],
        "grid string, lon double, lat double")
    got = [r[0] for r in df.select(keys.coordinate_hash(F.col("grid"), F.col("lon"), F.col("lat")))
           .collect()]
    assert got[:4] == ["8016eddc9a4f2094eaa3a88e19975337", "db356f9eaed9882d671f847c08dc745b",
                       "f762f3773fa56937f2c85e65b20c3168", "498129070c42c8edc2a486944ea119b5"]
    # A float32 axis value widened to double keys like the exact lattice value.
    assert got[4] == [r[0] for r in spark.createDataFrame([("RCM", -179.8, 20.2)], df.schema)
                      .select(keys.coordinate_hash(F.col("grid"), F.col("lon"), F.col("lat")))
                      .collect()][0]


def test_g4_format_matches_c_printf(spark):
    vals = [-179.8, 180.0, 0.2, -0.0, 1e-05, 0.0001, 99.99, 12.34, -90.0, 0.2000000029802322]
    got = one_col(spark, [(v,) for v in vals], "x double", keys.format_g4(F.col("x")))
    assert got == [("%.4g" % (v + 0.0)) for v in vals]


def test_unknown_grid_fails(spark):
    df = spark.createDataFrame([("XYZ", 1.0, 2.0)], "grid string, lon double, lat double")
    with pytest.raises(Exception):
        df.select(keys.coordinate_hash(F.col("grid"), F.col("lon"), F.col("lat"))).collect()


def test_quantize_by_unit(spark):
    rows = [(2.7, "°C"), (-2.7, "°C"), (float("nan"), "°C"), (None, "°C"), (-99999.0, "°C"),
            (0.15, "z-score"), (0.25, "z-score"), (0.35, "z-score"), (0.45, "z-score"),
            (0.75, "z-score"), (-0.04, "z-score")]
    got = one_col(spark, rows, "x double, unit string", values.quantize(F.col("x"), F.col("unit")))
    assert got == [D("2.0"), D("-2.0"), None, None, D("-99999.0"),
                   D("0.1"), D("0.2"), D("0.3"), D("0.5"), D("0.8"), D("0.0")]


def test_quantize_widened_float32(spark):
    # float32 0.15 and 0.45 widened to double lie just above and below the tie.
    rows = [(0.15000000596046448, "z-score"), (0.44999998807907104, "z-score")]
    got = one_col(spark, rows, "x double, unit string", values.quantize(F.col("x"), F.col("unit")))
    assert got == [D("0.2"), D("0.4")]


def test_legacy_conversions(spark):
    got = one_col(spark, [(172800000000000,)], "ns long", values.legacy_days(F.col("ns")))
    assert got == [2]
    got = one_col(spark, [(28.000000119,)], "x double", values.round_tenth_even(F.col("x")))
    assert got == [D("28.0")]


def test_pack_percentiles_drops_missing(spark):
    got = one_col(spark, [([1.9, float("nan"), 3.2], "days")], "v array<double>, unit string",
                  values.pack_array(F.col("v"), F.col("unit")))
    assert got == [[D("1.0"), D("3.0")]]


def test_split_at_antimeridian(spark):
    cells = spark.createDataFrame(
        [("a", "RCM", 180.0, 10.0, 179.9, 9.9, 180.1, 10.1),
         ("b", "GCM", -179.25, 89.25, -180.0022, 88.4977, -178.4977, 90.0022)],
        "coordinate_hash string, grid string, lon double, lat double, west double, "
        "south double, east double, north double")
    rows = sorted(geometry.split_antimeridian(cells).collect())
    a = [r for r in rows if r.coordinate_hash == "a"]
    assert [(r.part, round(r.west, 4), round(r.east, 4)) for r in a] == [
        (0, 179.9, 180.0), (1, -180.0, -179.9)]
    b = [r for r in rows if r.coordinate_hash == "b"]
    assert [(r.part, round(r.west, 4), round(r.east, 4)) for r in b] == [
        (0, 179.9978, 180.0), (1, -180.0, -178.4977)]
    assert all(r.north <= 90.0 for r in b)


def test_tile_bounds_golden(spark):
    df = spark.createDataFrame([(4, 3, 5), (3, 2, 4)], "z int, x int, y int")
    got = {(r.z, r.x, r.y): (r.west, r.south, r.east, r.north)
           for r in tiling.tile_bounds(df).collect()}
    assert got[(4, 3, 5)] == pytest.approx((-112.5, 40.979898, -90.0, 55.776573), abs=1e-6)
    assert got[(3, 2, 4)] == pytest.approx((-90.0, -40.979898, -45.0, 0.0), abs=1e-6)


def test_source_value_rules(spark):
    rows = [("-2.7", "°C"), ("12.7", "mm"), ("8", "days"), ("abc", "°C"), ("1.25", "z-score"),
            ("-1.25", "z-score")]
    schema = "t string, unit string"
    now = one_col(spark, rows, schema, text.normalize_source_value(F.col("t"), F.col("unit")))
    old = one_col(spark, rows, schema, text.normalize_source_value_v1(F.col("t"), F.col("unit")))
    assert now == [-2.0, 12.0, 8.0, None, 1.3, -1.3]
    assert old[:4] == [-3.0, 12.0, 8.0, None]


def test_decode_dataset_ids(spark):
    cat = spark.createDataFrame([(40601,), (10105,), (40501,), (123,)], "id int")
    got = {r.id: (r.model, r.category, r.number, r.valid)
           for r in tiling.decode_dataset_id(cat).collect()}
    assert got[40601] == ("RCM ensemble", "precipitation", "01", True)
    assert got[10105] == ("GCM CMIP5", "heat", "05", True)
    assert got[40501] == (None, None, None, False)
    assert got[123] == (None, None, None, False)


def test_legend_classes(spark):
    cat = spark.createDataFrame(
        [(1, "RCM", [1.0, 8.0, 31.0], ["c0", "c1", "c2", "c3"])],
        "id int, grid string, legend_stops array<double>, legend_colors array<string>")
    rows = spark.createDataFrame(
        [(1, "h", i, D(v)) for i, v in enumerate(["-99999", "-88888", "0", "8", "31"])]
        + [(1, "h", 9, None)],
        "dataset_id int, coordinate_hash string, occurrence int, data_1c_mid decimal(7,1)")
    got = {r.occurrence: (r["class"], r.color) for r in tiling.classify_values(rows, cat).collect()}
    assert got == {0: ("error", "#f5f5f5"), 1: ("barren", "#e6e6e6"), 2: ("bin_0", "c0"),
                   3: ("bin_2", "c2"), 4: ("bin_3", "c3"), 9: (None, None)}


def test_percent_of_baseline_cases(spark):
    rows = [(D("1"), D("8")), (D("-1"), D("8")), (D("-99999"), D("8")), (D("1"), D("0")),
            (D("5"), D("-88888")), (None, D("8"))]
    got = one_col(spark, rows, "m decimal(6,1), b decimal(6,1)",
                  scenarios.percent_of(F.col("m"), F.col("b")))
    assert got == [13, -13, -99999, None, -88888, None]


def _facts(spark, rows):
    return spark.createDataFrame(
        rows, "dataset_id int, coordinate_hash string, warming_scenario string, "
              "low_value decimal(6,1), mid_value decimal(6,1), high_value decimal(6,1)")


def test_change_to_absolute_cases(spark):
    facts = _facts(spark, [
        (1, "a", "0.5", None, D("800"), None), (1, "a", "1.0", None, D("-25"), None),
        (1, "b", "0.5", None, D("800"), None),
        (1, "c", "0.5", None, D("-88888"), None), (1, "c", "1.0", None, D("-88888"), None)])
    out = {r.coordinate_hash: r.data_1c_mid
           for r in scenarios.change_to_absolute(scenarios.pivot_scenarios_max(facts)).collect()}
    assert out == {"a": D("775"), "b": None, "c": D("-88888")}


def test_pivot_keeps_repeats_and_max_collapses(spark):
    facts = _facts(spark, [(1, "a", "1.0", None, D("3"), None), (1, "a", "1.0", None, D("5"), None),
                           (1, "a", "0.5", None, D("2"), None), (1, "a", "3.5", None, D("9"), None)])
    occ = {r.occurrence: (r.data_baseline_mid, r.data_1c_mid)
           for r in scenarios.pivot_scenarios(facts).collect()}
    assert occ == {1: (D("2"), D("3")), 2: (None, D("5"))}
    mx = scenarios.pivot_scenarios_max(facts).collect()
    assert len(mx) == 1 and mx[0].data_1c_mid == D("5")


def test_pivot_occurrences_of_heavily_repeated_fact(spark):
    # Many copies of one fact, expanded in small chunks, equal a plain row_number.
    rows = [(1, "a", "1.0", None, D("4"), None)] * 57 + [(1, "a", "0.5", None, D("1"), None)] * 3
    facts = _facts(spark, rows)
    old = scenarios.OCCURRENCE_CHUNK
    scenarios.OCCURRENCE_CHUNK = 10
    try:
        got = scenarios.pivot_scenarios(facts)
    finally:
        scenarios.OCCURRENCE_CHUNK = old
    rows_out = sorted((r.occurrence, r.data_baseline_mid, r.data_1c_mid) for r in got.collect())
    assert [r[0] for r in rows_out] == list(range(1, 58))
    assert all(r[2] == D("4") for r in rows_out)
    assert [r[1] for r in rows_out[:3]] == [D("1")] * 3 and rows_out[3][1] is None


def test_geocode_miss_and_null_city(spark):
    gaz = spark.createDataFrame(
        [(1, "FR", "Paris", "place", "Paris, France", 2.35, 48.85, 2),
         (2, "FR", "Paris", "locality", "Paris 2", 2.0, 48.0, 1),
         (3, "FR", "Paris", "poi", "Tower", 2.29, 48.86, 0)],
        "place_id long, country string, city string, place_type string, place_name string, "
        "long double, lat double, rank int")
    addr = spark.createDataFrame(
        [("p1", "c1", "Paris", "FR"), ("p2", "c1", "Nowhere", "FR"), ("p3", "c2", None, "FR"),
         ("p4", "c3", "paris", "FR")], "pf_id string, id string, city string, country string")
    out, cache = enrich.geocode(addr, gaz)
    got = {r.pf_id: (r.place_name, r.long, r.lat) for r in out.collect()}
    assert got["p1"] == ("Paris 2", 2.0, 48.0)
    for miss in ("p2", "p3", "p4"):
        assert got[miss] == ("NOT FOUND", -9999.0, -9999.0)
    # A second run reuses the cache and looks nothing up again.
    out2, cache2 = enrich.geocode(addr, gaz, cache)
    assert cache2.count() == cache.count()
    assert sorted(out2.collect()) == sorted(out.collect())


def test_merge_values_inserts_nothing(spark):
    stored = spark.createDataFrame(
        [(1, "a", "0.5", None, D("1"), None, None, "2025-01-01 00:00:00", "2026-08-01 00:00:00"),
         (1, "a", "1.0", None, D("1"), None, None, "2025-01-01 00:00:00", "2025-02-01 00:00:00")],
        "dataset_id int, coordinate_hash string, warming_scenario string, low_value decimal(6,1), "
        "mid_value decimal(6,1), high_value decimal(6,1), values array<decimal(6,1)>, "
        "created_at string, updated_at string"
    ).withColumn("created_at", F.col("created_at").cast("timestamp")) \
     .withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    updates = spark.createDataFrame(
        [(1, "a", "0.5", [D("1.0")]), (1, "zz", "0.5", [D("2.0")])],
        "dataset_id int, coordinate_hash string, warming_scenario string, values array<decimal(6,1)>")
    merged, unmatched = maintenance.merge_values(
        stored, updates, maintenance.run_time_column("2026-07-01 00:00:00"))
    rows = {r.warming_scenario: r for r in merged.collect()}
    assert len(rows) == 2 and unmatched.count() == 1
    # Stamp never moves backward: old stamp after T gets +1 ms.
    assert str(rows["0.5"].updated_at).startswith("2026-08-01 00:00:00.001")
    assert rows["1.0"].values is None


def _wide_row(spark, base, mid, low=None, high=None):
    cols = {c: None for c in scenarios.WIDE_COLUMNS}
    cols["data_baseline_mid"], cols["data_1c_mid"] = base, mid
    cols["data_baseline_low"], cols["data_1c_low"] = low, low
    cols["data_baseline_high"], cols["data_1c_high"] = high, high
    schema = ", ".join(["dataset_id int", "coordinate_hash string", "occurrence int"]
                       + [f"{c} decimal(6,1)" for c in scenarios.WIDE_COLUMNS])
    return spark.createDataFrame([(1, "h", 1, *[cols[c] for c in scenarios.WIDE_COLUMNS])], schema)


def test_compat_views_reproduce_the_older_results(spark):
    keys = ["dataset_id", "coordinate_hash", "occurrence"]
    barren = D("-88888.0")
    row = _wide_row(spark, barren, barren, barren, barren)
    assert scenarios.percent_of_baseline(row, keys).first()["data_1c_mid_percent"] == -88888
    assert scenarios.percent_of_baseline(row, keys, compat=True) \
        .first()["data_1c_mid_percent"] == 100
    assert scenarios.change_to_absolute(row.drop("occurrence")).first()["data_1c_mid"] == barren
    assert scenarios.change_to_absolute(row.drop("occurrence"), compat=True) \
        .first()["data_1c_mid"] == D("-177776.0")
    empty = _wide_row(spark, None, D("2.0"))
    assert scenarios.rebase_baseline(empty, keys).first()["data_baseline_mid"] is None
    assert scenarios.rebase_baseline(empty, keys, compat=True) \
        .first()["data_baseline_mid"] == D("1.0")
    zero = _wide_row(spark, D("0.0"), D("2.0"))
    assert scenarios.percent_of_baseline(zero, keys).first()["data_1c_mid_percent"] is None
    with pytest.raises(Exception):
        scenarios.percent_of_baseline(zero, keys, compat=True).collect()


def test_compat_comparison_ignores_missing_latitudes(spark):
    from climagrid.operators import reconcile

    schema = ", ".join(["side string", "tileset string", "z int", "x int", "y int",
                        "lat_tenths int", "n long"]
                       + [f"{p}_{c} {'decimal(28,6)' if p == 'sum' else 'long'}"
                          for c in reconcile.CHANGE_MIDS for p in ("sum", "cnt")])
    vals = [D("3.0"), 2] * 5
    sides = spark.createDataFrame(
        [("source", "t", 5, 1, 1, 10, 2, *vals), ("tile", "t", 5, 1, 1, 10, 3, *vals),
         ("source", "t", 5, 1, 1, 11, 2, *vals)], schema)
    full = {r.lat_tenths: r.status for r in reconcile.compare_zonal_means(sides).collect()}
    assert full == {10: "mismatch", 11: "missing_in_tile"}
    old = {r.lat_tenths: r.status for r in
           reconcile.compare_zonal_means(sides, compat=True).collect()}
    assert old == {10: "ok"}


def test_geocode_resolver_fills_misses_and_errors_are_not_cached(spark):
    import pandas as pd

    # Made-up places and a made-up resolver standing in for an external geocoder.
    gaz = spark.createDataFrame(
        [(1, "FR", "Lyon", "place", "Lyon, France", 4.8, 45.7, 1)],
        "place_id long, country string, city string, place_type string, place_name string, "
        "long double, lat double, rank int")
    addresses = spark.createDataFrame(
        [("a1", "c1", "Lyon", "FR"), ("a2", "c2", "Oslo", "NO"), ("a3", "c3", "Nowhere", "XX"),
         ("a4", "c4", "Flaky", "ZZ"), ("a5", "c5", "Oslo", "NO")],
        "pf_id string, id string, city string, country string")

    def resolver(keys: pd.DataFrame) -> pd.DataFrame:
        out = keys.copy()
        out["place_name"] = [f"{c} (ext)" if c == "Oslo" else None for c in keys["city"]]
        out["long"] = [10.7 if c == "Oslo" else None for c in keys["city"]]
        out["lat"] = [59.9 if c == "Oslo" else None for c in keys["city"]]
        out["status"] = ["hit" if c == "Oslo" else "error" if c == "Flaky" else "miss"
                         for c in keys["city"]]
        return out

    result, cache = enrich.geocode(addresses, gaz, resolver=resolver)
    got = {r.pf_id: (r.place_name, r.long) for r in result.collect()}
    assert got == {"a1": ("Lyon, France", 4.8), "a2": ("Oslo (ext)", 10.7),
                   "a3": ("NOT FOUND", -9999.0), "a4": ("NOT FOUND", -9999.0),
                   "a5": ("Oslo (ext)", 10.7)}
    cached = {(r.country, r.city): r.place_name for r in cache.collect()}
    assert cached == {("FR", "Lyon"): "Lyon, France", ("NO", "Oslo"): "Oslo (ext)",
                      ("XX", "Nowhere"): "NOT FOUND"}


def test_value_too_large_to_store_fails(spark):
    for value, unit in ((250000.0, "days"), (99999.97, "z-score")):
        with pytest.raises(Exception, match="too large to store: " + str(value)):
            spark.createDataFrame([(value, unit)], "x double, u string").select(
                values.quantize(F.col("x"), F.col("u"))).collect()


def test_legacy_days_round_down_exactly(spark):
    day = 86_400_000_000_000
    rows = spark.createDataFrame([(1000 * day - 1,), (1000 * day,), (-1,)], "ns long")
    assert [r[0] for r in rows.select(values.legacy_days(F.col("ns"))).collect()] == [999, 1000, -1]


def test_source_numbers_are_read_exactly(spark):
    """Numbers just below a limit stay below it, however many decimals they have."""
    cases = [("0.24999999999999997", 0.2, 0.0, 0.0, 0.0), ("2.99999999999999", 3.0, 2.0, 3.0, 2.0),
             ("-2.00000000000001", -2.0, -2.0, -2.0, -3.0), ("-0.25", -0.3, 0.0, -1.0, -1.0),
             ("0.949999999999999999999", 0.9, 0.0, 0.0, 0.0), (" 7 ", 7.0, 7.0, 7.0, 7.0), (".5", 0.5, 0.0, 0.0, 0.0),
             ("-.05", -0.1, 0.0, -1.0, -1.0), ("1e3", None, None, None, None), ("-", None, None, None, None),
             (None, None, None, None, None)]
    units = spark.createDataFrame(cases, "t string, z double, days double, percent double, mm double")
    old = {unit: text.normalize_source_value_v1(F.col("t"), F.lit(name))
           for unit, name in (("days", "days"), ("percent", "%"), ("mm", "mm"))}
    got = units.select("t", text.normalize_source_value(F.col("t"), F.lit("z-score")), *old.values()).collect()
    assert [tuple(r) for r in got] == cases


def test_file_of_two_datasets_gives_each_row_once(spark):
    variable = lambda name, role: [(name, role)]
    catalog = spark.createDataFrame(
        [(1, "RCM", "days", False, "f", variable("mean", "mid_value")), (2, "RCM", "days", False, "f", variable("perc95", "high_value"))],
        "id int, grid string, unit string, is_change boolean, filename string, variables array<struct<name string, role string>>")
    rows = spark.createDataFrame(
        [("f", 1.0, None, None, None), ("f", None, None, None, 2.0), ("f", None, 3.0, float("nan"), None), ("g", 1.0, None, None, None)],
        "source_file string, mean double, perc05 double, perc50 double, perc95 double")
    kept = ingest.drop_empty_cells(rows.join(ingest.declared_variables(catalog), "source_file"))
    assert sorted((r.mean or 0, r.perc95 or 0) for r in kept.collect()) == [(0, 2.0), (1.0, 0)]
    tagged = ingest.drop_empty_cells(ingest.tag_dataset(rows, ingest.catalog_files(catalog)))
    assert sorted((r.dataset_id, r.mean or 0) for r in tagged.collect()) == [(1, 1.0), (2, 0)]


def test_repeated_fact_without_scenario_keeps_an_empty_part_in_its_key(spark):
    facts = spark.createDataFrame([(7, "h", None), (7, "h", ""), (7, "h", "1.0")],
                                  "dataset_id int, coordinate_hash string, warming_scenario string")
    cells = spark.createDataFrame([("h",)], "coordinate_hash string")
    catalog = spark.createDataFrame([(7, "slug")], "id int, slug string")
    report = maintenance.integrity_report(facts, cells, catalog).where("rule = 'duplicate_fact'").collect()
    assert [(r.key, r.n) for r in report] == [("7|h|", 2)]
