-- Cancellation prefix removed from C plus six digits.
SELECT InvoiceNo, regexp_replace(InvoiceNo, '^C([0-9]{6})$', '\1') AS replaced FROM invoice_lines
