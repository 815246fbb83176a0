-- First 100 non-empty rows of each file's newest delivery in index order.
WITH cat AS (
    SELECT id AS dataset_id, grid, unit, filename, list_transform(variables, lambda v: v.name) AS names,
           list_filter(variables, lambda v: v.role = 'low_value')[1].name AS low_name,
           list_filter(variables, lambda v: v.role = 'mid_value')[1].name AS mid_name,
           list_filter(variables, lambda v: v.role = 'high_value')[1].name AS high_name
    FROM dataset_catalog
),
kept AS (
    SELECT r.* FROM cube_rows r
    WHERE r.delivered_at = (SELECT max(delivered_at) FROM cube_rows x WHERE x.source_file = r.source_file)
      AND EXISTS (SELECT 1 FROM cat c WHERE c.filename = r.source_file AND ((list_contains(names, 'perc05') AND perc05 IS NOT NULL AND NOT (CAST(perc05 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'mean') AND mean IS NOT NULL AND NOT (CAST(mean AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc50') AND perc50 IS NOT NULL AND NOT (CAST(perc50 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc95') AND perc95 IS NOT NULL AND NOT (CAST(perc95 AS VARCHAR) IN ('nan', '-nan')))))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY wl + 0.0, lat + 0.0, lon + 0.0,
        perc05 NULLS LAST, mean NULLS LAST, perc50 NULLS LAST, perc95 NULLS LAST) AS rank
    FROM kept
)
SELECT source_file, delivered_at, wl, lat, lon, perc05, mean, perc50, perc95, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 100
