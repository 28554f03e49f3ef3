-- Three raw columns.
SELECT InvoiceNo, StockCode, InvoiceDate FROM invoice_lines
