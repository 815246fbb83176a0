-- Each row of a catalogued file with the dataset id, grid and unit.
SELECT c.id AS dataset_id, c.grid, c.unit, r.*
FROM cube_rows r JOIN dataset_catalog c ON c.filename = r.source_file
