-- Rows per raw stock-code shape, every shape listed, plus the total.
WITH shaped AS (
  SELECT CASE
    WHEN StockCode IS NULL THEN 'null'
    WHEN regexp_matches(StockCode, '^[0-9]{5}$') THEN 'five_digits'
    WHEN regexp_matches(StockCode, '[0-9]{5}[A-Z]$') THEN 'upper_suffix'
    WHEN regexp_matches(StockCode, '[0-9]{5}[a-z]$') THEN 'lower_suffix'
    WHEN regexp_matches(StockCode, '[0-9]{5}[a-zA-Z]{2}$') THEN 'two_letter_suffix'
    ELSE 'other' END AS shape
  FROM invoice_lines
), shapes(shape) AS (
  VALUES ('null'), ('five_digits'), ('upper_suffix'), ('lower_suffix'), ('two_letter_suffix'), ('other')
)
SELECT s.shape, CAST(count(x.shape) AS BIGINT) AS rows
FROM shapes s LEFT JOIN shaped x ON x.shape = s.shape GROUP BY s.shape
UNION ALL SELECT 'total', CAST(count(*) AS BIGINT) FROM invoice_lines
