-- Per dataset quality counts over facts with a valid scenario.
WITH v AS (
    SELECT * FROM stored_facts WHERE warming_scenario IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
),
c AS (
    SELECT dataset_id, coordinate_hash, count(*) AS facts,
           bool_or(coalesce(low_value = -99999 OR mid_value = -99999 OR high_value = -99999, false)) AS has_error,
           bool_or(coalesce(low_value = -88888 OR mid_value = -88888 OR high_value = -88888, false)) AS has_barren,
           count(DISTINCT warming_scenario) AS n_scen,
           bool_or(coalesce(warming_scenario = '0.5' AND mid_value = 0, false)) AS zero_base,
           count(*) FILTER (WHERE mid_value IS NULL) AS null_mid
    FROM v GROUP BY 1, 2
)
SELECT dataset_id, CAST(sum(facts) AS BIGINT) AS facts, count(*) AS cells,
       count(*) FILTER (WHERE has_error) AS error_cells, count(*) FILTER (WHERE has_barren) AS barren_cells,
       count(*) FILTER (WHERE n_scen < 6) AS cells_missing_scenario,
       count(*) FILTER (WHERE zero_base) AS zero_baseline_cells, CAST(sum(null_mid) AS BIGINT) AS null_mid_facts
FROM c GROUP BY dataset_id
