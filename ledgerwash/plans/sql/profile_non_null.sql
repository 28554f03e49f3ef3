-- Non-NULL values per raw column and whether the column is incomplete.
SELECT 'InvoiceNo' AS column_name, CAST(count(InvoiceNo) AS BIGINT) AS non_null, count(InvoiceNo) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'StockCode' AS column_name, CAST(count(StockCode) AS BIGINT) AS non_null, count(StockCode) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'Description' AS column_name, CAST(count(Description) AS BIGINT) AS non_null, count(Description) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'Quantity' AS column_name, CAST(count(Quantity) AS BIGINT) AS non_null, count(Quantity) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'InvoiceDate' AS column_name, CAST(count(InvoiceDate) AS BIGINT) AS non_null, count(InvoiceDate) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'UnitPrice' AS column_name, CAST(count(UnitPrice) AS BIGINT) AS non_null, count(UnitPrice) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'CustomerID' AS column_name, CAST(count(CustomerID) AS BIGINT) AS non_null, count(CustomerID) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'Country' AS column_name, CAST(count(Country) AS BIGINT) AS non_null, count(Country) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'file_name' AS column_name, CAST(count(file_name) AS BIGINT) AS non_null, count(file_name) < count(*) AS incomplete FROM invoice_lines
UNION ALL SELECT 'landed_at' AS column_name, CAST(count(landed_at) AS BIGINT) AS non_null, count(landed_at) < count(*) AS incomplete FROM invoice_lines
