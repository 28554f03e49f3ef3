-- Stored Quantity and its repaired value, one row per raw line.
SELECT Quantity, CASE WHEN Quantity = -2147483648 THEN NULL WHEN Quantity < 0 THEN -Quantity ELSE Quantity END AS QuantityUpdate
FROM invoice_lines
