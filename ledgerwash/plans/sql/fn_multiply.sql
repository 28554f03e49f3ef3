-- Quantity times minus one; NULL where that overflows.
SELECT Quantity, CASE WHEN Quantity = -2147483648 THEN NULL ELSE -Quantity END AS negated FROM invoice_lines
