-- Lines more than a day behind the newest invoice time of earlier landings.
WITH d AS (
  SELECT InvoiceNo, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( |$)') THEN coalesce(try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M:%S'), try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M')) END AS t, file_name, landed_at FROM invoice_lines
), dated AS (SELECT * FROM d WHERE t IS NOT NULL),
landings AS (SELECT landed_at, max(t) AS m FROM dated GROUP BY landed_at),
marks AS (
  SELECT a.landed_at, max(b.m) AS watermark FROM landings a JOIN landings b ON b.landed_at < a.landed_at GROUP BY a.landed_at
)
SELECT InvoiceNo, t AS "timestamp", file_name, timezone('UTC', dated.landed_at) AS landed_at, watermark,
  (epoch_us(watermark) - epoch_us(t)) / 3600000000.0 AS lag_hours
FROM dated JOIN marks ON marks.landed_at = dated.landed_at
WHERE epoch_us(watermark) - epoch_us(t) > 24 * 3600000000
