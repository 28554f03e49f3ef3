-- Stored InvoiceNo and its repaired value, one row per raw line.
SELECT InvoiceNo, trim(regexp_replace(InvoiceNo, '^C([0-9]{6})$', '\1'), ' ') AS "invoiceno"
FROM invoice_lines
