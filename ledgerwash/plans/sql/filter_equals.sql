-- Raw lines whose description is exactly a question mark.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name, timezone('UTC', landed_at) AS landed_at FROM invoice_lines WHERE Description = '?'
