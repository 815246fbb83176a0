-- Source points with every tile of their dataset whose bounds contain them (edges included).
WITH lines AS (
    SELECT file_key, line_no, line,
           string_split(regexp_replace(line, '^"\(([^,]*),([^)]*)\)"', '(\1 \2)'), ',') AS f
    FROM source_lines
),
hdr AS (SELECT file_key, trim(f[1], '"') = 'coords' AS is_coords FROM lines WHERE line_no = 0),
scat AS (
    SELECT id AS dataset_id, unit, list_filter(variables, lambda v: v.role = 'mid_value')[1].name AS mid_name
    FROM dataset_catalog
),
d AS (
    SELECT l.file_key, l.line_no, l.f, coalesce(h.is_coords, false) AS is_coords,
           TRY_CAST(regexp_extract(l.file_key, '^validation/([0-9]+)/', 1) AS INTEGER) AS dataset_id
    FROM lines l LEFT JOIN hdr h USING (file_key) WHERE l.line_no > 0
),
dd AS (
    SELECT d.*, s.unit, s.mid_name,
        CASE WHEN is_coords THEN CASE WHEN regexp_matches(trim(regexp_extract(f[1], '\(([^ ]*) ', 1)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(regexp_extract(f[1], '\(([^ ]*) ', 1)) AS DOUBLE) END ELSE CASE WHEN regexp_matches(trim(f[1]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[1]) AS DOUBLE) END END AS lon,
        CASE WHEN is_coords THEN CASE WHEN regexp_matches(trim(regexp_extract(f[1], ' ([^)]*)\)', 1)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(regexp_extract(f[1], ' ([^)]*)\)', 1)) AS DOUBLE) END ELSE CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[2]) AS DOUBLE) END END AS lat
    FROM d LEFT JOIN scat s USING (dataset_id)
),
scan AS (
    SELECT file_key, line_no, dataset_id, lon, lat,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[4]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[4]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_baseline_low,
        CASE WHEN len(f) = 8 THEN NULL WHEN mid_name = 'mean' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[3]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[3]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'perc50' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[5]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[5]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_baseline_mid,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[6]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[6]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_baseline_high,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[8]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[8]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_1c_low,
        CASE WHEN len(f) = 8 THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[4]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[4]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'mean' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[7]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[7]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'perc50' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[9]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[9]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[9]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_1c_mid,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[10]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[10]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[10]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_1c_high,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[12]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[12]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[12]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_1_5c_low,
        CASE WHEN len(f) = 8 THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[5]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[5]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'mean' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[11]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[11]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[11]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'perc50' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[13]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[13]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[13]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_1_5c_mid,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[14]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[14]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[14]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_1_5c_high,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[16]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[16]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[16]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_2c_low,
        CASE WHEN len(f) = 8 THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[6]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[6]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'mean' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[15]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[15]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[15]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'perc50' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[17]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[17]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[17]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_2c_mid,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[18]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[18]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[18]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_2c_high,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[20]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[20]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[20]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_2_5c_low,
        CASE WHEN len(f) = 8 THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[7]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[7]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'mean' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[19]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[19]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[19]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'perc50' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[21]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[21]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[21]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_2_5c_mid,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[22]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[22]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[22]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_2_5c_high,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[24]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[24]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[24]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_3c_low,
        CASE WHEN len(f) = 8 THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[8]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[8]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'mean' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[23]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[23]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[23]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END WHEN mid_name = 'perc50' THEN CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[25]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[25]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[25]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_3c_mid,
        CASE WHEN len(f) = 8 THEN NULL ELSE CASE WHEN unit = 'z-score' THEN CAST(round(CASE WHEN regexp_matches(trim(f[26]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(trim(f[26]) AS DECIMAL(38,10)) END, 1) AS DOUBLE) ELSE TRY_CAST(regexp_extract(trim(f[26]), '^([+-]?[0-9]+)', 1) AS DOUBLE) END END AS data_3c_high
    FROM dd
), tiles AS (
    SELECT DISTINCT tileset, z, x, y,
           TRY_CAST(regexp_extract(tileset, '^[^.]+\.([0-9]+)', 1) AS INTEGER) AS dataset_id
    FROM tile_feats
),
tb AS (SELECT tileset, z, x, y, dataset_id, 360.0 * x / pow(2, z) - 180 AS west, degrees(atan(sinh(pi() * (1 - 2.0 * (y + 1) / pow(2, z))))) AS south, 360.0 * (x + 1) / pow(2, z) - 180 AS east, degrees(atan(sinh(pi() * (1 - 2.0 * y / pow(2, z))))) AS north FROM tiles),
inb AS (
    SELECT tb.tileset, tb.z, tb.x, tb.y, s.file_key, s.line_no, s.lon, s.lat
    FROM scan s JOIN tb ON tb.dataset_id = s.dataset_id
    WHERE s.lon IS NOT NULL AND s.lat IS NOT NULL
      AND tb.west <= s.lon AND s.lon <= tb.east AND tb.south <= s.lat AND s.lat <= tb.north
)
SELECT tileset, z, x, y, file_key, line_no FROM inb
