-- Stored facts of every dataset id above 40000 that the catalog knows.
SELECT dataset_id, coordinate_hash, warming_scenario, low_value, mid_value, high_value
FROM stored_facts WHERE dataset_id IN (SELECT id FROM dataset_catalog WHERE id > 40000)
