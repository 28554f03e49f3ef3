-- NULLs per raw column.
SELECT 'InvoiceNo' AS column_name, CAST(count(*) FILTER (WHERE InvoiceNo IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'StockCode' AS column_name, CAST(count(*) FILTER (WHERE StockCode IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'Description' AS column_name, CAST(count(*) FILTER (WHERE Description IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'Quantity' AS column_name, CAST(count(*) FILTER (WHERE Quantity IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'InvoiceDate' AS column_name, CAST(count(*) FILTER (WHERE InvoiceDate IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'UnitPrice' AS column_name, CAST(count(*) FILTER (WHERE UnitPrice IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'CustomerID' AS column_name, CAST(count(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'Country' AS column_name, CAST(count(*) FILTER (WHERE Country IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'file_name' AS column_name, CAST(count(*) FILTER (WHERE file_name IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL SELECT 'landed_at' AS column_name, CAST(count(*) FILTER (WHERE landed_at IS NULL) AS BIGINT) AS nulls FROM invoice_lines
