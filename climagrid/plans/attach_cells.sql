-- Wide rows joined to their cell's centre and box.
WITH occ AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, coordinate_hash, warming_scenario
                                 ORDER BY mid_value NULLS LAST, low_value NULLS LAST, high_value NULLS LAST) AS occurrence
    FROM stored_facts WHERE warming_scenario IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
),
wide AS (
    SELECT dataset_id, coordinate_hash, CAST(occurrence AS INTEGER) AS occurrence , max(CASE WHEN warming_scenario = '0.5' THEN low_value END) AS data_baseline_low, max(CASE WHEN warming_scenario = '0.5' THEN mid_value END) AS data_baseline_mid, max(CASE WHEN warming_scenario = '0.5' THEN high_value END) AS data_baseline_high, max(CASE WHEN warming_scenario = '1.0' THEN low_value END) AS data_1c_low, max(CASE WHEN warming_scenario = '1.0' THEN mid_value END) AS data_1c_mid, max(CASE WHEN warming_scenario = '1.0' THEN high_value END) AS data_1c_high, max(CASE WHEN warming_scenario = '1.5' THEN low_value END) AS data_1_5c_low, max(CASE WHEN warming_scenario = '1.5' THEN mid_value END) AS data_1_5c_mid, max(CASE WHEN warming_scenario = '1.5' THEN high_value END) AS data_1_5c_high, max(CASE WHEN warming_scenario = '2.0' THEN low_value END) AS data_2c_low, max(CASE WHEN warming_scenario = '2.0' THEN mid_value END) AS data_2c_mid, max(CASE WHEN warming_scenario = '2.0' THEN high_value END) AS data_2c_high, max(CASE WHEN warming_scenario = '2.5' THEN low_value END) AS data_2_5c_low, max(CASE WHEN warming_scenario = '2.5' THEN mid_value END) AS data_2_5c_mid, max(CASE WHEN warming_scenario = '2.5' THEN high_value END) AS data_2_5c_high, max(CASE WHEN warming_scenario = '3.0' THEN low_value END) AS data_3c_low, max(CASE WHEN warming_scenario = '3.0' THEN mid_value END) AS data_3c_mid, max(CASE WHEN warming_scenario = '3.0' THEN high_value END) AS data_3c_high
    FROM occ GROUP BY dataset_id, coordinate_hash, occurrence
)
SELECT w.dataset_id, w.coordinate_hash, w.occurrence, g.grid, g.lon, g.lat, g.west, g.south, g.east, g.north , data_baseline_low, data_baseline_mid, data_baseline_high, data_1c_low, data_1c_mid, data_1c_high, data_1_5c_low, data_1_5c_mid, data_1_5c_high, data_2c_low, data_2c_mid, data_2c_high, data_2_5c_low, data_2_5c_mid, data_2_5c_high, data_3c_low, data_3c_mid, data_3c_high
FROM wide w JOIN grid_cells g ON g.coordinate_hash = w.coordinate_hash
