-- Lines, invoices and invoice-time range per landing.
SELECT file_name, timezone('UTC', landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices,
  min(t) AS first_time, max(t) AS last_time, CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS undated
FROM (SELECT file_name, landed_at, InvoiceNo, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?( |$)') THEN coalesce(try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M:%S'), try_strptime(split_part(InvoiceDate, ' ', 1) || ' ' || split_part(InvoiceDate, ' ', 2), '%m/%d/%Y %H:%M')) END AS t FROM invoice_lines)
GROUP BY file_name, 2
