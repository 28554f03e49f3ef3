-- Stored Description and its repaired value, one row per raw line.
SELECT Description, replace(replace(coalesce(nullif(Description, '?'), 'No Description'), '''', ''), '"', '') AS "description"
FROM invoice_lines
