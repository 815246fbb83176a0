-- The stored facts with five chosen datasets loaded anew, percentiles included.
WITH fresh AS (
    SELECT * FROM {ingest_all_datasets} WHERE dataset_id IN (40104, 20102, 20901, 10101, 40801)
),
existing AS (FROM stored_facts UNION ALL BY NAME FROM global_facts)
SELECT f.dataset_id, f.coordinate_hash, f.warming_scenario, f.low_value, f.mid_value, f.high_value,
       p.values, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS updated_at
FROM fresh f LEFT JOIN {load_percentiles} p USING (dataset_id, coordinate_hash, warming_scenario)
UNION ALL BY NAME
FROM existing e WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.dataset_id = e.dataset_id)
