-- Every split, Mercator-clipped box part with each tile it overlaps (positive area), zooms 2-5.
WITH parts AS (
    SELECT coordinate_hash, 0 AS part, west, least(east, 180.0) AS east, south, north FROM grid_cells WHERE east > 180
    UNION ALL SELECT coordinate_hash, 1, -180.0, east - 360, south, north FROM grid_cells WHERE east > 180
    UNION ALL SELECT coordinate_hash, 0, west + 360, 180.0, south, north FROM grid_cells WHERE west < -180 AND NOT east > 180
    UNION ALL SELECT coordinate_hash, 1, -180.0, east, south, north FROM grid_cells WHERE west < -180 AND NOT east > 180
    UNION ALL SELECT coordinate_hash, 0, west, east, south, north FROM grid_cells WHERE east <= 180 AND west >= -180
),
clipped AS (
    SELECT coordinate_hash, part, west, east,
           greatest(greatest(south, -90.0), -85.0511287798) AS south,
           least(least(north, 90.0), 85.0511287798) AS north
    FROM parts
),
boxes AS (SELECT * FROM clipped WHERE south < north),
tiles AS (
    SELECT z, x, y,
           360.0 * x / pow(2, z) - 180 AS t_west, 360.0 * (x + 1) / pow(2, z) - 180 AS t_east,
           degrees(atan(sinh(pi() * (1 - 2.0 * (y + 1) / pow(2, z))))) AS t_south,
           degrees(atan(sinh(pi() * (1 - 2.0 * y / pow(2, z))))) AS t_north
    FROM generate_series(2, 5) g(z), LATERAL generate_series(0, CAST(pow(2, z) AS INTEGER) - 1) gx(x),
         LATERAL generate_series(0, CAST(pow(2, z) AS INTEGER) - 1) gy(y)
)
SELECT b.coordinate_hash, b.part, CAST(t.z AS INTEGER) AS z, CAST(t.x AS INTEGER) AS x, CAST(t.y AS INTEGER) AS y
FROM boxes b JOIN tiles t
  ON t.t_west < b.east AND t.t_east > b.west AND t.t_south < b.north AND t.t_north > b.south
