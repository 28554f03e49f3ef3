-- Time token padded to HH:mm:ss.
SELECT InvoiceDate, CASE WHEN regexp_matches(split_part(InvoiceDate, ' ', 2), '^[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$') THEN strftime(coalesce(try_strptime(split_part(InvoiceDate, ' ', 2), '%H:%M:%S'), try_strptime(split_part(InvoiceDate, ' ', 2), '%H:%M')), '%H:%M:%S') END AS time_text FROM invoice_lines
