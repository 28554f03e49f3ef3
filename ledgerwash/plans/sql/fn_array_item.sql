-- First and second space-separated token of the invoice date.
SELECT InvoiceDate, string_split(InvoiceDate, ' ')[1] AS date_text, string_split(InvoiceDate, ' ')[2] AS time_text FROM invoice_lines
