-- Bounds in degrees of every tile holding features.
SELECT z, x, y, 360.0 * x / pow(2, z) - 180 AS west, degrees(atan(sinh(pi() * (1 - 2.0 * (y + 1) / pow(2, z))))) AS south, 360.0 * (x + 1) / pow(2, z) - 180 AS east, degrees(atan(sinh(pi() * (1 - 2.0 * y / pow(2, z))))) AS north FROM (SELECT DISTINCT z, x, y FROM tile_feats)
