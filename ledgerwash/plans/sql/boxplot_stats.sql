-- Exact box-plot numbers for quantity and unit price.
WITH v AS (
  SELECT 'Quantity' AS column_name, CAST(Quantity AS DOUBLE) AS value FROM invoice_lines WHERE Quantity IS NOT NULL
  UNION ALL SELECT 'UnitPrice', UnitPrice FROM invoice_lines WHERE UnitPrice IS NOT NULL
), q AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS n,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY column_name
), f AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q
)
SELECT f.column_name, n, q1, median, q3, iqr, low_fence, high_fence,
  min(value) FILTER (WHERE value >= low_fence) AS whisker_low,
  max(value) FILTER (WHERE value <= high_fence) AS whisker_high,
  CAST(count(*) FILTER (WHERE value < low_fence OR value > high_fence) AS BIGINT) AS outliers
FROM f JOIN v ON v.column_name = f.column_name
GROUP BY ALL
