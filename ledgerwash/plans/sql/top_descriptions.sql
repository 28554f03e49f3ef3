-- The 20 most frequent raw descriptions, ranked.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, Description ASC NULLS LAST) AS INTEGER) AS rank, Description, rows
FROM (SELECT Description, CAST(count(*) AS BIGINT) AS rows FROM invoice_lines GROUP BY Description)
ORDER BY rows DESC, Description ASC NULLS LAST
LIMIT 20
