-- Stored StockCode and its repaired value, one row per raw line.
SELECT StockCode, trim(CASE WHEN NOT regexp_matches(CASE WHEN regexp_matches(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, '[0-9]{5}[a-z]$') THEN substring(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1, 5) || upper(right(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1)) ELSE CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END END, '[0-9]{5}[A-Z]?$') THEN '00000' ELSE CASE WHEN regexp_matches(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, '[0-9]{5}[a-z]$') THEN substring(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1, 5) || upper(right(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1)) ELSE CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END END END, ' ') AS "stockcode"
FROM invoice_lines
