-- Distinct warming levels with labels and row counts.
SELECT wl, printf('%.1f', wl) AS label,
       printf('%.1f', wl) IN ('0.5', '1.0', '1.5', '2.0', '2.5', '3.0') AS known, count(*) AS rows
FROM cube_rows GROUP BY wl
