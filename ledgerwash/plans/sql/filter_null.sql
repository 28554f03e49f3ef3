-- Raw lines without a customer.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name, timezone('UTC', landed_at) AS landed_at FROM invoice_lines WHERE CustomerID IS NULL
