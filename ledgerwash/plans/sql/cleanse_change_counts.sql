-- Rows each cleansing rule changed, per output column.
WITH c AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, UnitPrice, InvoiceDate,
  replace(replace(coalesce(nullif(Description, '?'), 'No Description'), '''', ''), '"', '') AS d, coalesce(CAST(nullif(TRY_CAST(trunc(CustomerID) AS INTEGER), 0) AS VARCHAR), '00000') AS cu, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( |$)') THEN coalesce(try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M:%S'), try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M')) END AS t, trim(regexp_replace(InvoiceNo, '^C([0-9]{6})$', '\1'), ' ') AS i, CASE WHEN Quantity = -2147483648 THEN NULL WHEN Quantity < 0 THEN -Quantity ELSE Quantity END AS q, CASE WHEN UnitPrice < 0 THEN -UnitPrice ELSE UnitPrice END AS p, trim(CASE WHEN NOT regexp_matches(CASE WHEN regexp_matches(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, '[0-9]{5}[a-z]$') THEN substring(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1, 5) || upper(right(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1)) ELSE CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END END, '[0-9]{5}[A-Z]?$') THEN '00000' ELSE CASE WHEN regexp_matches(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, '[0-9]{5}[a-z]$') THEN substring(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1, 5) || upper(right(CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END, 1)) ELSE CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END END END, ' ') AS s
  FROM invoice_lines
)
SELECT * FROM (VALUES
  ('invoiceno', (SELECT count(*) FROM c WHERE i IS DISTINCT FROM InvoiceNo)),
  ('stockcode', (SELECT count(*) FROM c WHERE s IS DISTINCT FROM StockCode)),
  ('description', (SELECT count(*) FROM c WHERE d IS DISTINCT FROM Description)),
  ('quantity', (SELECT count(*) FROM c WHERE q IS DISTINCT FROM Quantity)),
  ('unitprice', (SELECT count(*) FROM c WHERE p IS DISTINCT FROM UnitPrice)),
  ('customerid', (SELECT count(*) FROM c WHERE cu = '00000')),
  ('timestamp', (SELECT count(*) FROM c WHERE InvoiceDate IS NOT NULL AND t IS NULL)),
  ('country', 0)
) AS t(column_name, changed)
