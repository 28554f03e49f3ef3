-- Rows stored more than once, with their number of copies.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name, timezone('UTC', landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS copies FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
