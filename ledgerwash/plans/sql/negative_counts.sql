-- Negative values per numeric raw column.
SELECT 'Quantity' AS column_name, CAST(count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'UnitPrice', CAST(count(*) FILTER (WHERE UnitPrice < 0) AS BIGINT) FROM invoice_lines
UNION ALL SELECT 'CustomerID', CAST(count(*) FILTER (WHERE CustomerID < 0) AS BIGINT) FROM invoice_lines
