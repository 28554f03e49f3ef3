-- Raw lines whose invoice number is not exactly six digits.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name, timezone('UTC', landed_at) AS landed_at FROM invoice_lines WHERE NOT regexp_matches(InvoiceNo, '^[0-9]{6}$')
