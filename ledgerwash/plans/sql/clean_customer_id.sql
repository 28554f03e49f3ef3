-- Stored CustomerID and its repaired value, one row per raw line.
SELECT CustomerID, coalesce(CAST(nullif(TRY_CAST(trunc(CustomerID) AS INTEGER), 0) AS VARCHAR), '00000') AS "customerid"
FROM invoice_lines
