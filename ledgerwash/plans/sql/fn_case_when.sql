-- Sign class of the quantity.
SELECT Quantity, CASE WHEN Quantity IS NULL THEN 'missing' WHEN Quantity < 0 THEN 'negative' WHEN Quantity = 0 THEN 'zero' ELSE 'positive' END AS sign FROM invoice_lines
