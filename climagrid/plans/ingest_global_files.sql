-- Mid-only facts of each catalogued global file's newest delivery.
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
