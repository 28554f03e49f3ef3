-- Raw lines with every column name in lower case.
SELECT InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description, Quantity AS quantity, InvoiceDate AS invoicedate, UnitPrice AS unitprice, CustomerID AS customerid, Country AS country, file_name AS file_name, timezone('UTC', landed_at) AS landed_at
FROM invoice_lines
