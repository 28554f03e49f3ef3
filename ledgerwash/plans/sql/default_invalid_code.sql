-- Stored StockCode and its repaired value, one row per raw line.
SELECT StockCode, CASE WHEN NOT regexp_matches(StockCode, '[0-9]{5}[A-Z]?$') THEN '00000' ELSE StockCode END AS "stockcode"
FROM invoice_lines
