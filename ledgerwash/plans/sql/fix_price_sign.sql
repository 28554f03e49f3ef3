-- Stored UnitPrice and its repaired value, one row per raw line.
SELECT UnitPrice, CASE WHEN UnitPrice < 0 THEN -UnitPrice ELSE UnitPrice END AS "unitprice"
FROM invoice_lines
