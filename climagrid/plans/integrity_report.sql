-- Broken reference, uniqueness and range rules as (rule, key, n).
SELECT 'unknown_dataset' AS rule, CAST(dataset_id AS VARCHAR) AS key, count(*) AS n FROM stored_facts
WHERE dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT id FROM dataset_catalog) GROUP BY dataset_id
UNION ALL
SELECT 'unknown_cell', coordinate_hash, count(*) FROM stored_facts
WHERE coordinate_hash IS NOT NULL AND coordinate_hash NOT IN (SELECT coordinate_hash FROM grid_cells) GROUP BY coordinate_hash
UNION ALL
SELECT 'unknown_scenario', warming_scenario, count(*) FROM stored_facts
WHERE warming_scenario IS NOT NULL AND lower(warming_scenario) NOT IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
GROUP BY warming_scenario
UNION ALL
SELECT 'duplicate_fact', concat_ws('|', CAST(dataset_id AS VARCHAR), coordinate_hash, coalesce(warming_scenario, '')), count(*)
FROM stored_facts GROUP BY dataset_id, coordinate_hash, coalesce(warming_scenario, '') HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_cell', coordinate_hash, count(*) FROM grid_cells GROUP BY coordinate_hash HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_slug', lower(slug), count(*) FROM dataset_catalog GROUP BY lower(slug) HAVING count(*) > 1
