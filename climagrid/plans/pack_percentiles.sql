-- Each percentile row packed into one quantised array, missing entries left out.
SELECT p.source_file, p.wl, p.lat, p.lon, list_transform(list_filter([perc_0, perc_10, perc_20, perc_30, perc_40, perc_50, perc_60, perc_70, perc_80, perc_90, perc_100], lambda v: v IS NOT NULL AND NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))), lambda v: CASE WHEN unit = 'z-score' THEN CAST(printf('%.1f', v) AS DECIMAL(6,1)) ELSE CAST(trunc(v) AS DECIMAL(6,1)) END) AS "values", CAST(len(list_transform(list_filter([perc_0, perc_10, perc_20, perc_30, perc_40, perc_50, perc_60, perc_70, perc_80, perc_90, perc_100], lambda v: v IS NOT NULL AND NOT (CAST(v AS VARCHAR) IN ('nan', '-nan'))), lambda v: CASE WHEN unit = 'z-score' THEN CAST(printf('%.1f', v) AS DECIMAL(6,1)) ELSE CAST(trunc(v) AS DECIMAL(6,1)) END)) AS INTEGER) AS n
FROM pctl_rows p JOIN dataset_catalog c ON c.filename_pctl = p.source_file
