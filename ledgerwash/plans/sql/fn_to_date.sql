-- First token of the invoice date as a month/day/year date.
SELECT InvoiceDate, CASE WHEN regexp_matches(split_part(InvoiceDate, ' ', 1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(InvoiceDate, ' ', 1), '%m/%d/%Y') AS DATE) END AS invoice_day FROM invoice_lines
