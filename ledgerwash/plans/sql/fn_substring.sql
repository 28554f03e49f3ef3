-- First six and last character of the stock code.
SELECT StockCode, substring(StockCode, 1, 6) AS first_six, substring(StockCode, -1, 1) AS last_one FROM invoice_lines
