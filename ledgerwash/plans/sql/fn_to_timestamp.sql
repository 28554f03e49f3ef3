-- Date and padded time joined and read as a timestamp.
SELECT InvoiceDate, CAST(CASE WHEN regexp_matches(split_part(InvoiceDate, ' ', 1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(split_part(InvoiceDate, ' ', 1), '%m/%d/%Y') AS DATE) END AS TIMESTAMP) + CAST(CASE WHEN regexp_matches(split_part(InvoiceDate, ' ', 2), '^[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$') THEN strftime(coalesce(try_strptime(split_part(InvoiceDate, ' ', 2), '%H:%M:%S'), try_strptime(split_part(InvoiceDate, ' ', 2), '%H:%M')), '%H:%M:%S') END AS INTERVAL) AS "timestamp" FROM invoice_lines
