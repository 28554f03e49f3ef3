-- Date and time tokens joined by a space; NULL when either is missing.
SELECT InvoiceDate, string_split(InvoiceDate, ' ')[1] || ' ' || string_split(InvoiceDate, ' ')[2] AS joined FROM invoice_lines
