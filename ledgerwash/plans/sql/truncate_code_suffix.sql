-- Stored StockCode and its repaired value, one row per raw line.
SELECT StockCode, CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END AS "stockcode"
FROM invoice_lines
