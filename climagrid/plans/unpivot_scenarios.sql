-- Six rows per global row, one per level column, NaN as NULL.
SELECT source_file, delivered_at, lat, lon, s AS warming_scenario,
       CASE WHEN (CAST(v AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v END AS value
FROM (
    SELECT source_file, delivered_at, lat, lon, '0.5' AS s, v_0_5 AS v FROM gcm_rows
    UNION ALL SELECT source_file, delivered_at, lat, lon, '1.0', v_1_0 FROM gcm_rows
    UNION ALL SELECT source_file, delivered_at, lat, lon, '1.5', v_1_5 FROM gcm_rows
    UNION ALL SELECT source_file, delivered_at, lat, lon, '2.0', v_2_0 FROM gcm_rows
    UNION ALL SELECT source_file, delivered_at, lat, lon, '2.5', v_2_5 FROM gcm_rows
    UNION ALL SELECT source_file, delivered_at, lat, lon, '3.0', v_3_0 FROM gcm_rows
)
