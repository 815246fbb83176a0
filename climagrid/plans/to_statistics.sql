-- Every kept regional row as a fact row (all deliveries, repeats kept).
WITH cat AS (
    SELECT id AS dataset_id, grid, unit, filename, list_transform(variables, lambda v: v.name) AS names,
           list_filter(variables, lambda v: v.role = 'low_value')[1].name AS low_name,
           list_filter(variables, lambda v: v.role = 'mid_value')[1].name AS mid_name,
           list_filter(variables, lambda v: v.role = 'high_value')[1].name AS high_name
    FROM dataset_catalog
),
m AS (
    SELECT c.dataset_id, c.unit, r.delivered_at, r.wl, r.lat, r.lon,
           CASE low_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS low, CASE mid_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS mid, CASE high_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS high
    FROM cube_rows r JOIN cat c ON c.filename = r.source_file
    WHERE c.grid = 'RCM' AND ((list_contains(names, 'perc05') AND perc05 IS NOT NULL AND NOT (CAST(perc05 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'mean') AND mean IS NOT NULL AND NOT (CAST(mean AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc50') AND perc50 IS NOT NULL AND NOT (CAST(perc50 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc95') AND perc95 IS NOT NULL AND NOT (CAST(perc95 AS VARCHAR) IN ('nan', '-nan'))))
)
SELECT delivered_at, dataset_id, md5('RCMSRID=4326;POINT(' || printf('%.4g', lon + 0.0) || ' ' || printf('%.4g', lat + 0.0) || ')') AS coordinate_hash, printf('%.1f', wl) AS warming_scenario,
       CASE WHEN low IS NULL OR (CAST(low AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN unit = 'z-score' THEN CAST(printf('%.1f', low) AS DECIMAL(6,1)) ELSE CAST(trunc(low) AS DECIMAL(6,1)) END AS low_value, CASE WHEN mid IS NULL OR (CAST(mid AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN unit = 'z-score' THEN CAST(printf('%.1f', mid) AS DECIMAL(6,1)) ELSE CAST(trunc(mid) AS DECIMAL(6,1)) END AS mid_value, CASE WHEN high IS NULL OR (CAST(high AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN unit = 'z-score' THEN CAST(printf('%.1f', high) AS DECIMAL(6,1)) ELSE CAST(trunc(high) AS DECIMAL(6,1)) END AS high_value
FROM m WHERE printf('%.1f', wl) IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
