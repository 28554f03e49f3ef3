-- Each month's net sales over the latest landings known at the end of every month with landings.
WITH lines AS (
  SELECT file_name, timezone('UTC', landed_at) AS landed,
    CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( |$)') THEN coalesce(
      try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M:%S'),
      try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M')) END AS ts,
    CASE WHEN isfinite(UnitPrice) AND Quantity <> -2147483648 THEN
      Quantity * CAST(round(CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(30, 12)), 2) AS DECIMAL(20, 2)) END AS amount
  FROM invoice_lines
), closings AS (
  SELECT DISTINCT last_day(landed) AS closing FROM lines
), latest AS (
  SELECT closing, file_name, max(landed) AS landed FROM closings JOIN lines ON CAST(landed AS DATE) <= closing GROUP BY ALL
), known AS (
  SELECT closing, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS lines, coalesce(sum(amount), 0) AS net
  FROM latest JOIN lines USING (file_name, landed) GROUP BY ALL
), numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY closing) AS k FROM known
)
SELECT n.closing, n.month, n.lines, n.net, n.net - coalesce(b.net, 0) AS change
FROM numbered n LEFT JOIN numbered b ON b.k = n.k - 1 AND b.month IS NOT DISTINCT FROM n.month
