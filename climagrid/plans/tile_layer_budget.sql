-- Features, attribute values and size estimate per tile layer.
WITH f AS (
    SELECT tileset, z, x, y, layer,
      (CASE WHEN data_baseline_low IS NOT NULL AND NOT (CAST(data_baseline_low AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_baseline_mid IS NOT NULL AND NOT (CAST(data_baseline_mid AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_baseline_high IS NOT NULL AND NOT (CAST(data_baseline_high AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_1c_low IS NOT NULL AND NOT (CAST(data_1c_low AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_1c_mid IS NOT NULL AND NOT (CAST(data_1c_mid AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_1c_high IS NOT NULL AND NOT (CAST(data_1c_high AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_1_5c_low IS NOT NULL AND NOT (CAST(data_1_5c_low AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_1_5c_mid IS NOT NULL AND NOT (CAST(data_1_5c_mid AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_1_5c_high IS NOT NULL AND NOT (CAST(data_1_5c_high AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_2c_low IS NOT NULL AND NOT (CAST(data_2c_low AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_2c_mid IS NOT NULL AND NOT (CAST(data_2c_mid AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_2c_high IS NOT NULL AND NOT (CAST(data_2c_high AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_2_5c_low IS NOT NULL AND NOT (CAST(data_2_5c_low AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_2_5c_mid IS NOT NULL AND NOT (CAST(data_2_5c_mid AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_2_5c_high IS NOT NULL AND NOT (CAST(data_2_5c_high AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_3c_low IS NOT NULL AND NOT (CAST(data_3c_low AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_3c_mid IS NOT NULL AND NOT (CAST(data_3c_mid AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END
     + CASE WHEN data_3c_high IS NOT NULL AND NOT (CAST(data_3c_high AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS a
    FROM tile_feats
),
g AS (SELECT tileset, z, x, y, layer, count(*) AS features, CAST(sum(a) AS BIGINT) AS attributes FROM f GROUP BY ALL),
b AS (SELECT g.*, (features * 20 + attributes * 12) / 1024.0 AS est_kib,
             coalesce(l.layer_size, 2500) AS budget
      FROM g LEFT JOIN map_layers l ON l.layer = regexp_extract(g.layer, '^[0-9]+_(.*)$', 1))
SELECT tileset, z, x, y, layer, features, attributes, est_kib, est_kib > budget AS over_budget FROM b
