-- Each point's level mids of dataset 40104 as percentages of the baseline.
WITH e AS (WITH m AS (SELECT coordinate_hash, max(CASE WHEN warming_scenario = '0.5' THEN mid_value END) AS data_baseline_mid,
           max(CASE WHEN warming_scenario = '1.0' THEN mid_value END) AS data_1c_mid,
           max(CASE WHEN warming_scenario = '1.5' THEN mid_value END) AS data_1_5c_mid,
           max(CASE WHEN warming_scenario = '2.0' THEN mid_value END) AS data_2c_mid,
           max(CASE WHEN warming_scenario = '2.5' THEN mid_value END) AS data_2_5c_mid,
           max(CASE WHEN warming_scenario = '3.0' THEN mid_value END) AS data_3c_mid FROM stored_facts WHERE dataset_id = 40104 GROUP BY 1),
p AS (SELECT point_id, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND NOT (CAST(lon AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(lat AS VARCHAR) IN ('nan', '-nan')) AND abs(lat) <= 90 THEN
         md5('RCMSRID=4326;POINT(' || printf('%.4g', (2 * ((CAST(floor((lon + 179.8) / 0.2 + 0.5) AS BIGINT) % 1800 + 1800) % 1800) - 1798) / 10.0 + 0.0)
             || ' ' || printf('%.4g', (2 * CAST(floor((lat + 90) / 0.2 + 0.5) AS BIGINT) - 900) / 10.0 + 0.0) || ')') END AS coordinate_hash FROM points)
SELECT p.point_id, p.coordinate_hash, m.data_baseline_mid, m.data_1c_mid, m.data_1_5c_mid, m.data_2c_mid,
       m.data_2_5c_mid, m.data_3c_mid
FROM p LEFT JOIN m USING (coordinate_hash))
SELECT point_id, coordinate_hash, CASE WHEN data_1c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_1c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_1c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_1c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_1c_mid_percent, CASE WHEN data_1_5c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_1_5c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_1_5c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_1_5c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_1_5c_mid_percent,
       CASE WHEN data_2c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_2c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_2c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_2c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_2c_mid_percent, CASE WHEN data_2_5c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_2_5c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_2_5c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_2_5c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_2_5c_mid_percent,
       CASE WHEN data_3c_mid = -99999 OR data_baseline_mid = -99999 THEN -99999
            WHEN data_3c_mid = -88888 OR data_baseline_mid = -88888 THEN -88888
            WHEN data_3c_mid IS NULL OR data_baseline_mid IS NULL OR data_baseline_mid = 0 THEN NULL
            ELSE CAST(round(CAST(data_3c_mid AS DECIMAL(18,1)) * 100 / CAST(data_baseline_mid AS DECIMAL(18,1)), 0) AS INTEGER) END AS data_3c_mid_percent
FROM e
