-- Quantity and unit price statistics before and after cleansing.
WITH v AS (
  SELECT CAST(Quantity AS DOUBLE) AS rq, UnitPrice AS rp, CAST(CASE WHEN Quantity = -2147483648 THEN NULL WHEN Quantity < 0 THEN -Quantity ELSE Quantity END AS DOUBLE) AS cq, CASE WHEN UnitPrice < 0 THEN -UnitPrice ELSE UnitPrice END AS cp FROM invoice_lines
)
SELECT 'raw' AS stage, 'quantity' AS column_name, CAST(count(rq) AS BIGINT) AS count, avg(rq) AS mean, min(rq) AS min, max(rq) AS max, CAST(count(*) FILTER (WHERE rq < 0) AS BIGINT) AS negatives FROM v
UNION ALL SELECT 'raw', 'unitprice', count(rp), avg(rp), min(rp), max(rp), count(*) FILTER (WHERE rp < 0) FROM v
UNION ALL SELECT 'cleansed', 'quantity', count(cq), avg(cq), min(cq), max(cq), count(*) FILTER (WHERE cq < 0) FROM v
UNION ALL SELECT 'cleansed', 'unitprice', count(cp), avg(cp), min(cp), max(cp), count(*) FILTER (WHERE cp < 0) FROM v
