-- Raw low, mid and high of every catalogued regional row by role.
WITH cat AS (
    SELECT id AS dataset_id, grid, unit, filename, list_transform(variables, lambda v: v.name) AS names,
           list_filter(variables, lambda v: v.role = 'low_value')[1].name AS low_name,
           list_filter(variables, lambda v: v.role = 'mid_value')[1].name AS mid_name,
           list_filter(variables, lambda v: v.role = 'high_value')[1].name AS high_name
    FROM dataset_catalog
),
m AS (
    SELECT c.dataset_id, r.delivered_at, r.wl, r.lat, r.lon,
           CASE low_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS low, CASE mid_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS mid, CASE high_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS high
    FROM cube_rows r JOIN cat c ON c.filename = r.source_file WHERE c.grid = 'RCM'
)
SELECT dataset_id, delivered_at, wl, lat, lon,
       CASE WHEN (CAST(low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE low END AS low,
       CASE WHEN (CAST(mid AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE mid END AS mid,
       CASE WHEN (CAST(high AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE high END AS high
FROM m
