-- Older-format conversions of each present mean.
SELECT source_file, wl, lat, lon,
       CAST(floor(CAST(trunc(mean * 86400e9) AS BIGINT) / 86400000000000) AS BIGINT) AS days,
       CAST(printf('%.1f', mean) AS DECIMAL(6,1)) AS temp_c
FROM cube_rows WHERE mean IS NOT NULL AND NOT (CAST(mean AS VARCHAR) IN ('nan', '-nan'))
