-- Stored StockCode and its repaired value, one row per raw line.
SELECT StockCode, CASE WHEN regexp_matches(StockCode, '[0-9]{5}[a-z]$') THEN substring(StockCode, 1, 5) || upper(right(StockCode, 1)) ELSE StockCode END AS "stockcode"
FROM invoice_lines
