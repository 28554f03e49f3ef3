-- Customer number truncated to a 32-bit integer, and as text.
SELECT CustomerID, TRY_CAST(trunc(CustomerID) AS INTEGER) AS as_int, CAST(TRY_CAST(trunc(CustomerID) AS INTEGER) AS VARCHAR) AS as_text FROM invoice_lines
