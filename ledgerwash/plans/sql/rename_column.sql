-- Raw lines with the invoice number renamed.
SELECT InvoiceNo AS invoice_number, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name, timezone('UTC', landed_at) AS landed_at FROM invoice_lines
