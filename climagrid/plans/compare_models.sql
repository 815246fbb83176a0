-- Regional values averaged over each global cell by shared area, beside the global value.
WITH mids AS (
    SELECT dataset_id, coordinate_hash, warming_scenario, max(mid_value) AS mid
    FROM (FROM stored_facts UNION ALL BY NAME FROM global_facts)
    WHERE warming_scenario IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
    GROUP BY ALL HAVING mid NOT IN (-99999, -88888)
),
pairs AS (
    SELECT g.id AS global_id, r.id AS regional_id FROM dataset_catalog g JOIN dataset_catalog r
    ON g.grid = 'GCM' AND r.grid = 'RCM' AND g.unit = r.unit AND g.id % 10000 = r.id % 10000
       AND NOT g.is_change AND NOT r.is_change
),
lattice AS (
    SELECT -179.25 + 1.5 * i AS lon, -89.25 + 1.5 * j AS lat
    FROM (SELECT unnest(range(240)) AS i), (SELECT unnest(range(120)) AS j)
),
shared AS (
    SELECT b.coordinate_hash, l.lon, l.lat,
           radians(least(b.east, l.lon + 0.75) - greatest(b.west, l.lon - 0.75))
           * (sin(radians(least(b.north, l.lat + 0.75))) - sin(radians(greatest(b.south, l.lat - 0.75)))) AS area,
           radians(1.5) * (sin(radians(l.lat + 0.75)) - sin(radians(l.lat - 0.75))) AS cell
    FROM {split_antimeridian} b JOIN grid_cells c ON c.coordinate_hash = b.coordinate_hash AND c.grid = 'RCM'
    JOIN lattice l ON b.west < l.lon + 0.75 AND b.east > l.lon - 0.75
                  AND b.south < l.lat + 0.75 AND b.north > l.lat - 0.75
),
means AS (
    SELECT p.global_id, p.regional_id, s.lon, s.lat, m.warming_scenario,
           sum(m.mid * s.area) / sum(s.area) AS regional_mean, sum(s.area) / max(s.cell) AS covered
    FROM pairs p JOIN mids m ON m.dataset_id = p.regional_id JOIN shared s USING (coordinate_hash)
    GROUP BY ALL
)
SELECT a.*, g.mid AS global_mid
FROM means a LEFT JOIN mids g
  ON g.dataset_id = a.global_id AND g.warming_scenario = a.warming_scenario
 AND g.coordinate_hash = md5('GCMSRID=4326;POINT(' || printf('%.2f', a.lon) || ' ' || printf('%.2f', a.lat) || ')')
