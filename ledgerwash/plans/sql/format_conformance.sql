-- Invoice numbers matching, breaking and missing each format.
SELECT 'six_digits' AS "check",
  CAST(count(*) FILTER (WHERE regexp_matches(InvoiceNo, '^[0-9]{6}$')) AS BIGINT) AS matching,
  CAST(count(*) FILTER (WHERE NOT regexp_matches(InvoiceNo, '^[0-9]{6}$')) AS BIGINT) AS breaking,
  CAST(count(*) FILTER (WHERE InvoiceNo IS NULL) AS BIGINT) AS nulls
FROM invoice_lines
UNION ALL
SELECT 'cancel_prefix',
  CAST(count(*) FILTER (WHERE regexp_matches(InvoiceNo, '^C[0-9]{6}$')) AS BIGINT),
  CAST(count(*) FILTER (WHERE NOT regexp_matches(InvoiceNo, '^C[0-9]{6}$')) AS BIGINT),
  CAST(count(*) FILTER (WHERE InvoiceNo IS NULL) AS BIGINT)
FROM invoice_lines
