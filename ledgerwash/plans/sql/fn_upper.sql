-- Upper-cased stock code.
SELECT StockCode, upper(StockCode) AS upper_code FROM invoice_lines
