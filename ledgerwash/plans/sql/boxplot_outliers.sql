-- Raw lines beyond the box-plot fences, once per measured column.
WITH v AS (
  SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS value FROM invoice_lines WHERE Quantity IS NOT NULL
  UNION ALL SELECT 'UnitPrice', UnitPrice FROM invoice_lines WHERE UnitPrice IS NOT NULL
), q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name
), f AS (
  SELECT column_name, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q
), rows AS (
  SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS value, * FROM invoice_lines
  UNION ALL SELECT 'UnitPrice', UnitPrice, * FROM invoice_lines
)
SELECT r.column_name, r.value, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name, timezone('UTC', landed_at) AS landed_at
FROM rows r JOIN f ON f.column_name = r.column_name
WHERE r.value < f.low_fence OR r.value > f.high_fence
