-- Each level's mid as a percentage of the baseline mid, sentinels kept.
WITH occ AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, coordinate_hash, warming_scenario
                                 ORDER BY mid_value NULLS LAST, low_value NULLS LAST, high_value NULLS LAST) AS occurrence
    FROM stored_facts WHERE warming_scenario IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
),
wide AS (
    SELECT dataset_id, coordinate_hash, CAST(occurrence AS INTEGER) AS occurrence , max(CASE WHEN warming_scenario = '0.5' THEN low_value END) AS data_baseline_low, max(CASE WHEN warming_scenario = '0.5' THEN mid_value END) AS data_baseline_mid, max(CASE WHEN warming_scenario = '0.5' THEN high_value END) AS data_baseline_high, max(CASE WHEN warming_scenario = '1.0' THEN low_value END) AS data_1c_low, max(CASE WHEN warming_scenario = '1.0' THEN mid_value END) AS data_1c_mid, max(CASE WHEN warming_scenario = '1.0' THEN high_value END) AS data_1c_high, max(CASE WHEN warming_scenario = '1.5' THEN low_value END) AS data_1_5c_low, max(CASE WHEN warming_scenario = '1.5' THEN mid_value END) AS data_1_5c_mid, max(CASE WHEN warming_scenario = '1.5' THEN high_value END) AS data_1_5c_high, max(CASE WHEN warming_scenario = '2.0' THEN low_value END) AS data_2c_low, max(CASE WHEN warming_scenario = '2.0' THEN mid_value END) AS data_2c_mid, max(CASE WHEN warming_scenario = '2.0' THEN high_value END) AS data_2c_high, max(CASE WHEN warming_scenario = '2.5' THEN low_value END) AS data_2_5c_low, max(CASE WHEN warming_scenario = '2.5' THEN mid_value END) AS data_2_5c_mid, max(CASE WHEN warming_scenario = '2.5' THEN high_value END) AS data_2_5c_high, max(CASE WHEN warming_scenario = '3.0' THEN low_value END) AS data_3c_low, max(CASE WHEN warming_scenario = '3.0' THEN mid_value END) AS data_3c_mid, max(CASE WHEN warming_scenario = '3.0' THEN high_value END) AS data_3c_high
    FROM occ GROUP BY dataset_id, coordinate_hash, occurrence
)
SELECT dataset_id, coordinate_hash, occurrence, data_baseline_mid,
       CASE WHEN data_1c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_1c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_1c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_1c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_1c_mid_percent,
       CASE WHEN data_1_5c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_1_5c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_1_5c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_1_5c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_1_5c_mid_percent,
       CASE WHEN data_2c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_2c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_2c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_2c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_2c_mid_percent,
       CASE WHEN data_2_5c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_2_5c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_2_5c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_2_5c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_2_5c_mid_percent,
       CASE WHEN data_3c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_3c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_3c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_3c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_3c_mid_percent
FROM wide
