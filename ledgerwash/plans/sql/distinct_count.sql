-- Distinct values per source column, NULL counted as one value.
SELECT 'InvoiceNo' AS column_name, CAST(count(DISTINCT InvoiceNo) + max(CASE WHEN InvoiceNo IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(InvoiceNo IS NULL) AS with_null FROM invoice_lines
UNION ALL SELECT 'StockCode' AS column_name, CAST(count(DISTINCT StockCode) + max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(StockCode IS NULL) AS with_null FROM invoice_lines
UNION ALL SELECT 'Description' AS column_name, CAST(count(DISTINCT Description) + max(CASE WHEN Description IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(Description IS NULL) AS with_null FROM invoice_lines
UNION ALL SELECT 'Quantity' AS column_name, CAST(count(DISTINCT Quantity) + max(CASE WHEN Quantity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(Quantity IS NULL) AS with_null FROM invoice_lines
UNION ALL SELECT 'InvoiceDate' AS column_name, CAST(count(DISTINCT InvoiceDate) + max(CASE WHEN InvoiceDate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(InvoiceDate IS NULL) AS with_null FROM invoice_lines
UNION ALL SELECT 'UnitPrice' AS column_name, CAST(count(DISTINCT UnitPrice) + max(CASE WHEN UnitPrice IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(UnitPrice IS NULL) AS with_null FROM invoice_lines
UNION ALL SELECT 'CustomerID' AS column_name, CAST(count(DISTINCT CustomerID) + max(CASE WHEN CustomerID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(CustomerID IS NULL) AS with_null FROM invoice_lines
UNION ALL SELECT 'Country' AS column_name, CAST(count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values, bool_or(Country IS NULL) AS with_null FROM invoice_lines
