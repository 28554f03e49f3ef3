-- Distinct raw stock codes ending in five digits and two letters.
SELECT DISTINCT StockCode FROM invoice_lines WHERE regexp_matches(StockCode, '[0-9]{5}[a-zA-Z]{2}$')
