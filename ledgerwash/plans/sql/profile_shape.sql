-- Row and column count of the raw lines.
SELECT CAST(count(*) AS BIGINT) AS rows, 10 AS columns FROM invoice_lines
