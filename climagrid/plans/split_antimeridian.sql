-- Boxes split at 180, latitude clamped to the poles.
WITH c AS (SELECT coordinate_hash, west, east, greatest(south, -90.0) AS south, least(north, 90.0) AS north FROM grid_cells)
SELECT coordinate_hash, 0 AS part, west, south, least(east, 180.0) AS east, north FROM c WHERE east > 180
UNION ALL SELECT coordinate_hash, 1, -180.0, south, east - 360, north FROM c WHERE east > 180
UNION ALL SELECT coordinate_hash, 0, west + 360, south, 180.0, north FROM c WHERE west < -180 AND NOT east > 180
UNION ALL SELECT coordinate_hash, 1, -180.0, south, east, north FROM c WHERE west < -180 AND NOT east > 180
UNION ALL SELECT coordinate_hash, 0, west, south, east, north FROM c WHERE east <= 180 AND west >= -180
