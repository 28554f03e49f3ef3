-- Cleansed invoice lines: the eight published columns per raw line.
SELECT
  replace(replace(coalesce(nullif(Description, '?'), 'No Description'), '''', ''), '"', '') AS description,
  coalesce(CAST(nullif(TRY_CAST(trunc(CustomerID) AS INTEGER), 0) AS VARCHAR), '00000') AS customerid,
  Country AS country,
  CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( |$)') THEN coalesce(try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M:%S'), try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M')) END AS "timestamp",
  trim(regexp_replace(InvoiceNo, '^C([0-9]{6})$', '\1'), ' ') AS invoiceno,
  CASE WHEN Quantity = -2147483648 THEN NULL WHEN Quantity < 0 THEN -Quantity ELSE Quantity END AS quantity,
  CASE WHEN UnitPrice < 0 THEN -UnitPrice ELSE UnitPrice END AS unitprice,
  trim(CASE WHEN NOT regexp_matches(CASE WHEN regexp_matches(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, '[0-9]{5}[a-z]$') THEN substring(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1, 5) || upper(right(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1)) ELSE CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END END, '[0-9]{5}[A-Z]?$') THEN '00000' ELSE CASE WHEN regexp_matches(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, '[0-9]{5}[a-z]$') THEN substring(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1, 5) || upper(right(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1)) ELSE CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END END END, ' ') AS stockcode
FROM invoice_lines
