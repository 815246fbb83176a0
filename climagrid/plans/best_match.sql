-- Best place or locality per country and city: lowest rank, then lowest place_id.
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY rank, place_id) AS rn,
           count(*) OVER (PARTITION BY country, city) AS candidates
    FROM gazetteer WHERE place_type IN ('place', 'locality')
)
SELECT country, city, place_id, place_name, candidates FROM c WHERE rn = 1
