-- Geocoded addresses with the six mids of dataset 40104 at each found place.
WITH best AS (
    SELECT country, city, place_name, long, lat FROM (
        SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY rank, place_id) AS rn
        FROM gazetteer WHERE place_type IN ('place', 'locality')) WHERE rn = 1
),
geo AS (
    SELECT a.pf_id, a.id, a.city, a.country, coalesce(b.place_name, 'NOT FOUND') AS place_name,
           CASE WHEN b.place_name IS NULL THEN -9999.0 ELSE b.long END AS long,
           CASE WHEN b.place_name IS NULL THEN -9999.0 ELSE b.lat END AS lat
    FROM addresses a LEFT JOIN best b ON a.country = b.country AND a.city = b.city
),
m AS (SELECT coordinate_hash, max(CASE WHEN warming_scenario = '0.5' THEN mid_value END) AS data_baseline_mid,
           max(CASE WHEN warming_scenario = '1.0' THEN mid_value END) AS data_1c_mid,
           max(CASE WHEN warming_scenario = '1.5' THEN mid_value END) AS data_1_5c_mid,
           max(CASE WHEN warming_scenario = '2.0' THEN mid_value END) AS data_2c_mid,
           max(CASE WHEN warming_scenario = '2.5' THEN mid_value END) AS data_2_5c_mid,
           max(CASE WHEN warming_scenario = '3.0' THEN mid_value END) AS data_3c_mid FROM stored_facts WHERE dataset_id = 40104 GROUP BY 1),
g AS (SELECT pf_id, place_name, CASE WHEN long IS NOT NULL AND lat IS NOT NULL AND NOT (CAST(long AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(lat AS VARCHAR) IN ('nan', '-nan')) AND abs(lat) <= 90 THEN
         md5('RCMSRID=4326;POINT(' || printf('%.4g', (2 * ((CAST(floor((long + 179.8) / 0.2 + 0.5) AS BIGINT) % 1800 + 1800) % 1800) - 1798) / 10.0 + 0.0)
             || ' ' || printf('%.4g', (2 * CAST(floor((lat + 90) / 0.2 + 0.5) AS BIGINT) - 900) / 10.0 + 0.0) || ')') END AS coordinate_hash FROM geo)
SELECT g.pf_id, g.place_name, g.coordinate_hash, m.data_baseline_mid, m.data_1c_mid, m.data_1_5c_mid,
       m.data_2c_mid, m.data_2_5c_mid, m.data_3c_mid
FROM g LEFT JOIN m USING (coordinate_hash)
