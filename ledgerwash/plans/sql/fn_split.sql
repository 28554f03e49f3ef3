-- Invoice date text split at spaces.
SELECT InvoiceDate, string_split(InvoiceDate, ' ') AS parts FROM invoice_lines
