-- Cell boxes and their closed rings (NW, SW, SE, NE, NW).
WITH b AS (
    SELECT coordinate_hash, lon - (CASE grid WHEN 'RCM' THEN 0.09999999660721 WHEN 'GCM' THEN 0.75225225 END) AS west, lat - (CASE grid WHEN 'RCM' THEN 0.099999999999991 WHEN 'GCM' THEN 0.75225225 END) AS south,
           lon + (CASE grid WHEN 'RCM' THEN 0.09999999660721 WHEN 'GCM' THEN 0.75225225 END) AS east, lat + (CASE grid WHEN 'RCM' THEN 0.099999999999991 WHEN 'GCM' THEN 0.75225225 END) AS north
    FROM grid_cells
)
SELECT coordinate_hash, west, south, east, north,
       CASE WHEN west IS NOT NULL THEN
           [[west, north], [west, south], [east, south], [east, north], [west, north]] END AS ring
FROM b
