-- Axis ranges, distinct counts and smallest steps of each file's newest delivery.
WITH rows AS (
    SELECT source_file, delivered_at, lon + 0.0 AS lon, lat + 0.0 AS lat FROM cube_rows
    UNION ALL SELECT source_file, delivered_at, lon + 0.0, lat + 0.0 FROM gcm_rows
),
newest AS (
    SELECT r.* FROM rows r
    JOIN (SELECT source_file, max(delivered_at) AS d FROM rows GROUP BY 1) n
      ON r.source_file = n.source_file AND r.delivered_at = n.d
),
lons AS (SELECT DISTINCT source_file, lon AS v FROM newest),
lats AS (SELECT DISTINCT source_file, lat AS v FROM newest),
lon_g AS (SELECT source_file, v, v - lag(v) OVER (PARTITION BY source_file ORDER BY v) AS g FROM lons),
lat_g AS (SELECT source_file, v, v - lag(v) OVER (PARTITION BY source_file ORDER BY v) AS g FROM lats),
a AS (SELECT source_file, min(v) AS lon_min, max(v) AS lon_max, count(*) AS lon_n, min(g) AS lon_step FROM lon_g GROUP BY 1),
b AS (SELECT source_file, min(v) AS lat_min, max(v) AS lat_max, count(*) AS lat_n, min(g) AS lat_step FROM lat_g GROUP BY 1)
SELECT a.source_file, lon_min, lon_max, lon_n, lon_step, lat_min, lat_max, lat_n, lat_step
FROM a JOIN b USING (source_file)
