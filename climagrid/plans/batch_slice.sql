-- Batch 1 of 1,500,000 rows of the file with most rows: its newest delivery's non-empty rows
-- in (wl, lat, lon) order.
WITH kept AS (
SELECT * FROM {drop_empty_cells}
),
latest AS (
    SELECT * FROM kept QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
),
biggest AS (
    SELECT r.source_file FROM cube_rows r WHERE r.source_file IN (SELECT filename FROM dataset_catalog)
    GROUP BY r.source_file ORDER BY count(*) DESC, r.source_file LIMIT 1
),
placed AS (
    SELECT l.*, row_number() OVER (ORDER BY wl + 0.0, lat + 0.0, lon + 0.0, perc05 NULLS LAST,
                                   mean NULLS LAST, perc50 NULLS LAST, perc95 NULLS LAST,
                                   CAST(lon AS VARCHAR)) AS pos
    FROM latest l JOIN biggest b USING (source_file)
)
SELECT source_file, delivered_at, wl, lat, lon, perc05, mean, perc50, perc95
FROM placed WHERE pos BETWEEN 1 AND 1500000
