-- Raw values of catalogued files quantised by unit.
SELECT r.source_file, r.delivered_at, r.wl, r.lat, r.lon, CASE WHEN perc05 IS NULL OR (CAST(perc05 AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN c.unit = 'z-score' THEN CAST(printf('%.1f', perc05) AS DECIMAL(6,1)) ELSE CAST(trunc(perc05) AS DECIMAL(6,1)) END AS q_perc05, CASE WHEN mean IS NULL OR (CAST(mean AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN c.unit = 'z-score' THEN CAST(printf('%.1f', mean) AS DECIMAL(6,1)) ELSE CAST(trunc(mean) AS DECIMAL(6,1)) END AS q_mean, CASE WHEN perc50 IS NULL OR (CAST(perc50 AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN c.unit = 'z-score' THEN CAST(printf('%.1f', perc50) AS DECIMAL(6,1)) ELSE CAST(trunc(perc50) AS DECIMAL(6,1)) END AS q_perc50, CASE WHEN perc95 IS NULL OR (CAST(perc95 AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN c.unit = 'z-score' THEN CAST(printf('%.1f', perc95) AS DECIMAL(6,1)) ELSE CAST(trunc(perc95) AS DECIMAL(6,1)) END AS q_perc95
FROM cube_rows r JOIN dataset_catalog c ON c.filename = r.source_file
