-- Raw lines whose stock code fits neither accepted format.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, file_name, timezone('UTC', landed_at) AS landed_at FROM invoice_lines
WHERE NOT regexp_matches(StockCode, '^[0-9]{5}$') AND NOT regexp_matches(StockCode, '[0-9]{5}[a-zA-Z]$')
