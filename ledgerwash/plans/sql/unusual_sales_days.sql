-- Days whose units lie more than ten spreads from the median of the product's last 90 days.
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
), daily AS (
  SELECT item, CAST(ts AS DATE) AS day, CAST(sum(Quantity) AS BIGINT) AS units FROM lines WHERE Quantity > 0 AND item <> '00000' AND ts IS NOT NULL GROUP BY ALL
), past AS (
  SELECT d.item, d.day, d.units, list(p.units) AS past, median(p.units) AS usual
  FROM daily d JOIN daily p ON p.item = d.item AND p.day BETWEEN d.day - 90 AND d.day - 1 GROUP BY ALL HAVING count(*) >= 10
), spreads AS (
  SELECT *, greatest(1.0, list_aggregate(list_transform(past, lambda x: abs(x - usual)), 'median')) AS spread FROM past
)
SELECT item AS stockcode, day, units, usual, spread FROM spreads WHERE abs(units - usual) > 10 * spread
