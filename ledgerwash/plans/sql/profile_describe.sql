-- Count, mean, sample stddev, min and max per source column; text keeps text min and max.
SELECT 'InvoiceNo', CAST(count(InvoiceNo) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(InvoiceNo), max(InvoiceNo) FROM invoice_lines
UNION ALL SELECT 'StockCode', CAST(count(StockCode) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(StockCode), max(StockCode) FROM invoice_lines
UNION ALL SELECT 'Description', CAST(count(Description) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(Description), max(Description) FROM invoice_lines
UNION ALL SELECT 'Quantity' AS column_name, CAST(count(Quantity) AS BIGINT) AS count, avg(Quantity) AS mean, stddev_samp(Quantity) AS stddev, CAST(min(Quantity) AS DOUBLE) AS min_num, CAST(max(Quantity) AS DOUBLE) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM invoice_lines
UNION ALL SELECT 'InvoiceDate', CAST(count(InvoiceDate) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(InvoiceDate), max(InvoiceDate) FROM invoice_lines
UNION ALL SELECT 'UnitPrice' AS column_name, CAST(count(UnitPrice) AS BIGINT) AS count, avg(UnitPrice) AS mean, stddev_samp(UnitPrice) AS stddev, CAST(min(UnitPrice) AS DOUBLE) AS min_num, CAST(max(UnitPrice) AS DOUBLE) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM invoice_lines
UNION ALL SELECT 'CustomerID' AS column_name, CAST(count(CustomerID) AS BIGINT) AS count, avg(CustomerID) AS mean, stddev_samp(CustomerID) AS stddev, CAST(min(CustomerID) AS DOUBLE) AS min_num, CAST(max(CustomerID) AS DOUBLE) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM invoice_lines
UNION ALL SELECT 'Country', CAST(count(Country) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(Country), max(Country) FROM invoice_lines
