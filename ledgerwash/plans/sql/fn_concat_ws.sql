-- First five characters and the upper-cased last one, NULLs skipped.
SELECT StockCode, concat_ws('', substring(StockCode, 1, 5), upper(substring(StockCode, -1, 1))) AS joined FROM invoice_lines
