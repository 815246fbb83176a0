-- Facts left after deleting the datasets whose category digits are 09.
SELECT dataset_id, coordinate_hash, warming_scenario, low_value, mid_value, high_value
FROM stored_facts
WHERE dataset_id NOT IN (SELECT id FROM dataset_catalog WHERE substr(CAST(id AS VARCHAR), 2, 2) = '09')
