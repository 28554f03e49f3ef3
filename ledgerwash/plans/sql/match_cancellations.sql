-- Each cancelled line with the latest earlier sale of the same customer and product and at least as many units.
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
), cancelled AS (
  SELECT *, row_number() OVER () AS id FROM lines WHERE Quantity < 0 AND regexp_matches(InvoiceNo, '^ *[Cc]')
), matches AS (
  SELECT c.id, trim(regexp_replace(s.InvoiceNo, '^C([0-9]{6})$', '\1'), ' ') AS sale_no, s.ts
  FROM cancelled c JOIN lines s ON s.customer = c.customer AND s.item = c.item AND s.ts < c.ts AND s.Quantity >= -CAST(c.Quantity AS BIGINT)
  WHERE c.customer <> '00000' AND c.item <> '00000'
), latest AS (
  SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, sale_no) = 1
)
SELECT InvoiceNo, customer AS customerid, item AS stockcode, c.ts AS "timestamp", -CAST(Quantity AS BIGINT) AS units,
  m.sale_no AS sale_invoiceno, m.ts AS sale_timestamp
FROM cancelled c LEFT JOIN latest m USING (id)
