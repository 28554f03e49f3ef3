-- Type, rows, non-NULL, NULL, distinct and negative counts per source column.
SELECT 'InvoiceNo' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(InvoiceNo) AS BIGINT) AS non_null, CAST(count(*) - count(InvoiceNo) AS BIGINT) AS nulls, CAST(count(DISTINCT InvoiceNo) + max(CASE WHEN InvoiceNo IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'StockCode' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(StockCode) AS BIGINT) AS non_null, CAST(count(*) - count(StockCode) AS BIGINT) AS nulls, CAST(count(DISTINCT StockCode) + max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'Description' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(Description) AS BIGINT) AS non_null, CAST(count(*) - count(Description) AS BIGINT) AS nulls, CAST(count(DISTINCT Description) + max(CASE WHEN Description IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'Quantity' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(Quantity) AS BIGINT) AS non_null, CAST(count(*) - count(Quantity) AS BIGINT) AS nulls, CAST(count(DISTINCT Quantity) + max(CASE WHEN Quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'InvoiceDate' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(InvoiceDate) AS BIGINT) AS non_null, CAST(count(*) - count(InvoiceDate) AS BIGINT) AS nulls, CAST(count(DISTINCT InvoiceDate) + max(CASE WHEN InvoiceDate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'UnitPrice' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(UnitPrice) AS BIGINT) AS non_null, CAST(count(*) - count(UnitPrice) AS BIGINT) AS nulls, CAST(count(DISTINCT UnitPrice) + max(CASE WHEN UnitPrice IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE UnitPrice < 0) AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'CustomerID' AS column_name, 'double' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(CustomerID) AS BIGINT) AS non_null, CAST(count(*) - count(CustomerID) AS BIGINT) AS nulls, CAST(count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(count(*) FILTER (WHERE CustomerID < 0) AS BIGINT) AS negatives FROM invoice_lines
UNION ALL SELECT 'Country' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(Country) AS BIGINT) AS non_null, CAST(count(*) - count(Country) AS BIGINT) AS nulls, CAST(count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS negatives FROM invoice_lines
