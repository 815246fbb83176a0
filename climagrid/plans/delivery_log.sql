-- Every delivery with its row count and whether it is its file's newest.
WITH d AS (
    SELECT source_file, delivered_at, count(*) AS rows FROM cube_rows GROUP BY 1, 2
    UNION ALL SELECT source_file, delivered_at, count(*) FROM gcm_rows GROUP BY 1, 2
)
SELECT source_file, delivered_at, rows,
       delivered_at = max(delivered_at) OVER (PARTITION BY source_file) AS latest
FROM d
