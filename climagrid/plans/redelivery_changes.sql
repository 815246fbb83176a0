-- What the newest delivery of each redelivered file adds, removes, keeps and changes.
WITH facts AS (
    SELECT dataset_id, coordinate_hash, warming_scenario, delivered_at,
           max(low_value) AS low, max(mid_value) AS mid, max(high_value) AS high
    FROM {to_statistics} GROUP BY ALL
),
deliveries AS (
    SELECT c.id AS dataset_id, max(r.delivered_at) AS newest
    FROM cube_rows r JOIN dataset_catalog c ON c.filename = r.source_file AND c.grid = 'RCM'
    GROUP BY c.id HAVING count(DISTINCT r.delivered_at) > 1
),
new AS (SELECT f.* FROM facts f JOIN deliveries d ON d.dataset_id = f.dataset_id AND f.delivered_at = d.newest),
old AS (
    SELECT f.* FROM facts f JOIN deliveries d ON d.dataset_id = f.dataset_id AND f.delivered_at < d.newest
    QUALIFY row_number() OVER (PARTITION BY f.dataset_id, f.coordinate_hash, f.warming_scenario
                               ORDER BY f.delivered_at DESC) = 1
),
pairs AS (
    SELECT dataset_id, warming_scenario, n.delivered_at IS NOT NULL AS has_new, o.delivered_at IS NOT NULL AS has_old,
           n.low IS NOT DISTINCT FROM o.low AND n.mid IS NOT DISTINCT FROM o.mid
               AND n.high IS NOT DISTINCT FROM o.high AS equal,
           CASE WHEN n.mid NOT IN (-99999, -88888) AND o.mid NOT IN (-99999, -88888)
                THEN abs(n.mid - o.mid) END AS change
    FROM new n FULL JOIN old o USING (dataset_id, coordinate_hash, warming_scenario)
)
SELECT dataset_id, warming_scenario, count(*) FILTER (NOT has_old) AS added, count(*) FILTER (NOT has_new) AS removed,
       count(*) FILTER (has_new AND has_old AND equal) AS same,
       count(*) FILTER (has_new AND has_old AND NOT equal) AS changed, max(change) AS max_change
FROM pairs GROUP BY ALL
