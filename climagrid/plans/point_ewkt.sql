-- Cell centres as extended WKT and parsed back.
SELECT coordinate_hash, ewkt,
       CAST(regexp_extract(ewkt, 'POINT\((\S+) (\S+)\)', 1) AS DOUBLE) AS lon_back,
       CAST(regexp_extract(ewkt, 'POINT\((\S+) (\S+)\)', 2) AS DOUBLE) AS lat_back
FROM (SELECT coordinate_hash, 'SRID=4326;POINT(' || CASE grid WHEN 'RCM' THEN printf('%.4g', lon + 0.0) WHEN 'GCM' THEN printf('%.2f', lon + 0.0) END || ' ' || CASE grid WHEN 'RCM' THEN printf('%.4g', lat + 0.0) WHEN 'GCM' THEN printf('%.2f', lat + 0.0) END || ')' AS ewkt
      FROM grid_cells)
