-- Cells with every layer box of their family they overlap, clipped to it.
SELECT coordinate_hash, layer, greatest(c.west, l.west) AS west, greatest(c.south, l.south) AS south,
       least(c.east, l.east) AS east, least(c.north, l.north) AS north
FROM grid_cells c JOIN map_layers l
  ON (CASE WHEN c.grid = 'GCM' THEN 'world' ELSE 'regional' END)
   = (CASE WHEN l.tileset_kind = 'world' THEN 'world' ELSE 'regional' END)
WHERE greatest(c.west, l.west) < least(c.east, l.east) AND greatest(c.south, l.south) < least(c.north, l.north)
