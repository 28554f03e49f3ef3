-- Invoice number without outer spaces.
SELECT InvoiceNo, trim(InvoiceNo, ' ') AS trimmed FROM invoice_lines
