-- Model, category and number of each catalog id.
WITH d AS (
    SELECT id, CAST(id AS VARCHAR) AS t FROM dataset_catalog
),
m AS (
    SELECT id, t,
        CASE substr(t, 1, 1) WHEN '1' THEN 'GCM CMIP5' WHEN '2' THEN 'RCM REMO'
             WHEN '3' THEN 'RCM RegCM' WHEN '4' THEN 'RCM ensemble' END AS model,
        CASE TRY_CAST(substr(t, 2, 2) AS INTEGER) WHEN 1 THEN 'heat' WHEN 4 THEN 'heat' WHEN 2 THEN 'cold'
             WHEN 3 THEN 'humidity' WHEN 6 THEN 'precipitation' WHEN 7 THEN 'drought' WHEN 9 THEN 'other' END AS category
    FROM d
),
v AS (SELECT *, regexp_matches(t, '^[0-9]{5}$') AND model IS NOT NULL AND category IS NOT NULL AS valid FROM m)
SELECT id, CASE WHEN valid THEN model END AS model, CASE WHEN valid THEN category END AS category,
       CASE WHEN valid THEN substr(t, 4, 2) END AS number, valid
FROM v
