-- Of the customers who first bought in a month, how many buy in each later month.
WITH kept AS (
  SELECT *, coalesce(CAST(nullif(TRY_CAST(trunc(CustomerID) AS INTEGER), 0) AS VARCHAR), '00000') AS customer,
    CASE WHEN regexp_matches(StockCode, '[a-zA-Z]{2}$') THEN substring(StockCode, 1, 6) ELSE StockCode END AS code,
    CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( |$)') THEN coalesce(
      try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M:%S'),
      try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M')) END AS ts
  FROM invoice_lines WHERE (file_name, landed_at) IN (SELECT (file_name, max(landed_at)) FROM invoice_lines GROUP BY file_name)
), raised AS (
  SELECT * REPLACE (CASE WHEN regexp_matches(code, '[0-9]{5}[a-z]$') THEN substring(code, 1, 5) || upper(right(code, 1)) ELSE code END AS code) FROM kept
), lines AS (
  SELECT *, CASE WHEN regexp_matches(code, '[0-9]{5}[A-Z]?$') THEN trim(code, ' ') WHEN code IS NOT NULL THEN '00000' END AS item FROM raised
), active AS (
  SELECT DISTINCT customer, CAST(date_trunc('month', ts) AS DATE) AS month FROM lines WHERE Quantity > 0 AND customer <> '00000' AND ts IS NOT NULL
), first AS (
  SELECT customer, min(month) AS cohort FROM active GROUP BY customer
), sizes AS (
  SELECT cohort, count(*) AS n FROM first GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS customers, count(*) / any_value(n) AS share
FROM active JOIN first USING (customer) JOIN sizes USING (cohort) GROUP BY ALL
