-- Lines, units and gross amount of each invoice in each landing, from the cleansed lines.
WITH cleansed AS (
  SELECT file_name, landed_at,
    trim(CASE WHEN regexp_full_match(InvoiceNo, 'C\d{6}') THEN substr(InvoiceNo, 2) ELSE InvoiceNo END, ' ') AS invoiceno,
    CASE WHEN Quantity < 0 AND Quantity > -2147483648 THEN -Quantity WHEN Quantity = -2147483648 THEN NULL ELSE Quantity END AS quantity,
    abs(UnitPrice) AS unitprice
  FROM invoice_lines
)
SELECT file_name, landed_at AT TIME ZONE 'UTC' AS landed_at, invoiceno, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * unitprice) AS amount
FROM cleansed GROUP BY ALL
