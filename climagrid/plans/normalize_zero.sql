-- Coordinates with negative zero replaced by zero.
SELECT source_file, delivered_at, wl, lat + 0.0 AS lat, lon + 0.0 AS lon FROM cube_rows
