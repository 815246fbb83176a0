-- Rows of catalogued files with at least one declared variable present.
WITH cat AS (
    SELECT id AS dataset_id, grid, unit, filename, list_transform(variables, lambda v: v.name) AS names,
           list_filter(variables, lambda v: v.role = 'low_value')[1].name AS low_name,
           list_filter(variables, lambda v: v.role = 'mid_value')[1].name AS mid_name,
           list_filter(variables, lambda v: v.role = 'high_value')[1].name AS high_name
    FROM dataset_catalog
)
SELECT r.source_file, r.delivered_at, r.wl, r.lat, r.lon, r.perc05, r.mean, r.perc50, r.perc95
FROM cube_rows r
WHERE EXISTS (SELECT 1 FROM cat c WHERE c.filename = r.source_file AND ((list_contains(names, 'perc05') AND perc05 IS NOT NULL AND NOT (CAST(perc05 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'mean') AND mean IS NOT NULL AND NOT (CAST(mean AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc50') AND perc50 IS NOT NULL AND NOT (CAST(perc50 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc95') AND perc95 IS NOT NULL AND NOT (CAST(perc95 AS VARCHAR) IN ('nan', '-nan')))))
