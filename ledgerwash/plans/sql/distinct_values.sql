-- Distinct countries, NULL included.
SELECT DISTINCT Country FROM invoice_lines
