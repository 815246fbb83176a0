-- Points per legend class for every regional dataset and warming level.
WITH levels AS (
    SELECT c.id AS dataset_id, c.is_change, c.legend_stops, c.legend_colors, s.warming_scenario
    FROM dataset_catalog c, (SELECT unnest(['0.5', '1.0', '1.5', '2.0', '2.5', '3.0']) AS warming_scenario) s
    WHERE c.grid = 'RCM'
),
mids AS (
    SELECT dataset_id, coordinate_hash, warming_scenario, max(mid_value) AS mid FROM stored_facts GROUP BY ALL
),
point_values AS (
    SELECT l.*, CAST(CASE WHEN NOT l.is_change OR l.warming_scenario = '0.5' THEN m.mid
                WHEN m.mid = -99999 OR b.mid = -99999 THEN -99999
                WHEN m.mid = -88888 OR b.mid = -88888 THEN -88888 ELSE m.mid + b.mid END AS DOUBLE) AS v
    FROM levels l CROSS JOIN {enrich_points} p
    LEFT JOIN mids m ON m.dataset_id = l.dataset_id AND m.coordinate_hash = p.coordinate_hash
                    AND m.warming_scenario = l.warming_scenario
    LEFT JOIN mids b ON b.dataset_id = l.dataset_id AND b.coordinate_hash = p.coordinate_hash
                    AND b.warming_scenario = '0.5'
),
classes AS (
    SELECT dataset_id, warming_scenario, v, len(list_filter(legend_stops, lambda s: s <= v)) AS bin, legend_colors
    FROM point_values
)
SELECT dataset_id, warming_scenario,
       CASE WHEN v IS NULL THEN 'none' WHEN v < -99998 THEN 'error' WHEN v < -88887 THEN 'barren'
            ELSE 'bin_' || bin END AS class,
       CASE WHEN v IS NULL THEN NULL WHEN v < -99998 THEN '#f5f5f5' WHEN v < -88887 THEN '#e6e6e6'
            ELSE legend_colors[bin + 1] END AS color,
       count(*) AS n, count(*) / (SELECT count(*) FROM points) AS share
FROM classes GROUP BY ALL
