-- Each cell's key recomputed from grid, lon and lat.
SELECT coordinate_hash, computed_hash, computed_hash = coordinate_hash AS matches FROM (
    SELECT coordinate_hash,
           md5(grid || 'SRID=4326;POINT(' || CASE grid WHEN 'RCM' THEN printf('%.4g', lon + 0.0) WHEN 'GCM' THEN printf('%.2f', lon + 0.0) END || ' ' || CASE grid WHEN 'RCM' THEN printf('%.4g', lat + 0.0) WHEN 'GCM' THEN printf('%.2f', lat + 0.0) END || ')') AS computed_hash
    FROM grid_cells)
