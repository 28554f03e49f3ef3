-- Whether the stock code ends in five digits and a lower-case letter.
SELECT StockCode, regexp_matches(StockCode, '[0-9]{5}[a-z]$') AS matches FROM invoice_lines
