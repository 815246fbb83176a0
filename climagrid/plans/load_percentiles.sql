-- Facts carrying only the packed percentile array, one per key.
SELECT DISTINCT c.id AS dataset_id, md5('RCMSRID=4326;POINT(' || printf('%.4g', lon + 0.0) || ' ' || printf('%.4g', lat + 0.0) || ')') AS coordinate_hash, printf('%.1f', wl) AS warming_scenario,
       list_transform(list_filter([perc_0, perc_10, perc_20, perc_30, perc_40, perc_50, perc_60, perc_70, perc_80, perc_90, perc_100], lambda v: v IS NOT NULL AND NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))), lambda v: CASE WHEN unit = 'z-score' THEN CAST(printf('%.1f', v) AS DECIMAL(6,1)) ELSE CAST(trunc(v) AS DECIMAL(6,1)) END) AS "values"
FROM pctl_rows p JOIN dataset_catalog c ON c.filename_pctl = p.source_file
WHERE len(list_transform(list_filter([perc_0, perc_10, perc_20, perc_30, perc_40, perc_50, perc_60, perc_70, perc_80, perc_90, perc_100], lambda v: v IS NOT NULL AND NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))), lambda v: CASE WHEN unit = 'z-score' THEN CAST(printf('%.1f', v) AS DECIMAL(6,1)) ELSE CAST(trunc(v) AS DECIMAL(6,1)) END)) > 0 AND printf('%.1f', wl) IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0')
