-- Regional and global facts of the whole catalog.
SELECT * FROM (
WITH cat AS (
    SELECT id AS dataset_id, unit, filename,
           list_transform(variables, lambda v: v.name) AS names,
           list_filter(variables, lambda v: v.role = 'low_value')[1].name AS low_name,
           list_filter(variables, lambda v: v.role = 'mid_value')[1].name AS mid_name,
           list_filter(variables, lambda v: v.role = 'high_value')[1].name AS high_name
    FROM dataset_catalog WHERE grid = 'RCM'
),
tagged AS (
    SELECT r.*, c.* FROM cube_rows r JOIN cat c ON c.filename = r.source_file
),
newest AS (
    SELECT source_file AS f, max(delivered_at) AS d FROM tagged GROUP BY 1
),
kept AS (
    SELECT t.* FROM tagged t JOIN newest n ON t.source_file = n.f AND t.delivered_at = n.d
    WHERE (list_contains(names, 'perc05') AND perc05 IS NOT NULL AND NOT (CAST(perc05 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'mean') AND mean IS NOT NULL AND NOT (CAST(mean AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc50') AND perc50 IS NOT NULL AND NOT (CAST(perc50 AS VARCHAR) IN ('nan', '-nan')))
       OR (list_contains(names, 'perc95') AND perc95 IS NOT NULL AND NOT (CAST(perc95 AS VARCHAR) IN ('nan', '-nan')))
),
mapped AS (
    SELECT dataset_id, unit, wl, lat, lon,
        CASE low_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean
                      WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS low,
        CASE mid_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean
                      WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS mid,
        CASE high_name WHEN 'perc05' THEN perc05 WHEN 'mean' THEN mean
                       WHEN 'perc50' THEN perc50 WHEN 'perc95' THEN perc95 END AS high
    FROM kept
),
facts AS (
    SELECT DISTINCT
        dataset_id,
        md5('RCMSRID=4326;POINT(' || printf('%.4g', lon + 0.0) || ' '
            || printf('%.4g', lat + 0.0) || ')') AS coordinate_hash,
        printf('%.1f', wl) AS warming_scenario,
        CASE WHEN low IS NULL OR (CAST(low AS VARCHAR) IN ('nan', '-nan')) THEN NULL
             WHEN unit = 'z-score' THEN CAST(printf('%.1f', low) AS DECIMAL(6,1))
             ELSE CAST(trunc(low) AS DECIMAL(6,1)) END AS low_value,
        CASE WHEN mid IS NULL OR (CAST(mid AS VARCHAR) IN ('nan', '-nan')) THEN NULL
             WHEN unit = 'z-score' THEN CAST(printf('%.1f', mid) AS DECIMAL(6,1))
             ELSE CAST(trunc(mid) AS DECIMAL(6,1)) END AS mid_value,
        CASE WHEN high IS NULL OR (CAST(high AS VARCHAR) IN ('nan', '-nan')) THEN NULL
             WHEN unit = 'z-score' THEN CAST(printf('%.1f', high) AS DECIMAL(6,1))
             ELSE CAST(trunc(high) AS DECIMAL(6,1)) END AS high_value
    FROM mapped
)
SELECT * FROM facts
WHERE warming_scenario IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
) UNION ALL SELECT * FROM (
WITH cat AS (
    SELECT id AS dataset_id, unit, filename, variables FROM dataset_catalog WHERE grid = 'GCM'
),
tagged AS (SELECT g.*, c.* FROM gcm_rows g JOIN cat c ON c.filename = g.source_file),
newest AS (SELECT source_file AS f, max(delivered_at) AS d FROM tagged GROUP BY 1),
kept AS (
    SELECT t.* FROM tagged t JOIN newest n ON t.source_file = n.f AND t.delivered_at = n.d
    WHERE NOT ((v_0_5 IS NULL OR (CAST(v_0_5 AS VARCHAR) IN ('nan', '-nan'))) AND (v_1_0 IS NULL OR (CAST(v_1_0 AS VARCHAR) IN ('nan', '-nan')))
           AND (v_1_5 IS NULL OR (CAST(v_1_5 AS VARCHAR) IN ('nan', '-nan'))) AND (v_2_0 IS NULL OR (CAST(v_2_0 AS VARCHAR) IN ('nan', '-nan')))
           AND (v_2_5 IS NULL OR (CAST(v_2_5 AS VARCHAR) IN ('nan', '-nan'))) AND (v_3_0 IS NULL OR (CAST(v_3_0 AS VARCHAR) IN ('nan', '-nan'))))
),
long AS (
    SELECT dataset_id, unit, lon, lat, variables[1].role AS scen, v_0_5 AS v FROM kept
    UNION ALL SELECT dataset_id, unit, lon, lat, variables[2].role, v_1_0 FROM kept
    UNION ALL SELECT dataset_id, unit, lon, lat, variables[3].role, v_1_5 FROM kept
    UNION ALL SELECT dataset_id, unit, lon, lat, variables[4].role, v_2_0 FROM kept
    UNION ALL SELECT dataset_id, unit, lon, lat, variables[5].role, v_2_5 FROM kept
    UNION ALL SELECT dataset_id, unit, lon, lat, variables[6].role, v_3_0 FROM kept
)
SELECT DISTINCT dataset_id, md5('GCMSRID=4326;POINT(' || printf('%.2f', lon + 0.0) || ' ' || printf('%.2f', lat + 0.0) || ')') AS coordinate_hash, scen AS warming_scenario,
       CAST(NULL AS DECIMAL(6,1)) AS low_value, CASE WHEN v IS NULL OR (CAST(v AS VARCHAR) IN ('nan', '-nan')) THEN NULL WHEN unit = 'z-score' THEN CAST(printf('%.1f', v) AS DECIMAL(6,1)) ELSE CAST(trunc(v) AS DECIMAL(6,1)) END AS mid_value,
       CAST(NULL AS DECIMAL(6,1)) AS high_value
FROM long WHERE scen IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
)
