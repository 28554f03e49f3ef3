-- The first 38 distinct countries ascending, NULL first, ranked.
SELECT CAST(row_number() OVER (ORDER BY Country ASC NULLS FIRST) AS INTEGER) AS rank, Country
FROM (SELECT DISTINCT Country FROM invoice_lines)
ORDER BY Country ASC NULLS FIRST
LIMIT 38
