-- Tileset names and labels: east and west for regional datasets, one for global ones.
SELECT id, s AS suffix, 'atlasgrid.' || id || '-' || s || '-v3' AS tileset, name || ' -- v3' AS label
FROM dataset_catalog, (VALUES ('east'), ('west')) t(s) WHERE grid = 'RCM'
UNION ALL
SELECT id, NULL, 'atlasgrid.' || id, name || ' -- v3' FROM dataset_catalog WHERE grid <> 'RCM'
