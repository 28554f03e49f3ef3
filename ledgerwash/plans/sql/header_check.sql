-- Header of each landed CSV file against the expected column list.
SELECT file_name, header,
  coalesce(header = 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country', false) AS exact,
  coalesce(lower(header) = 'invoiceno,stockcode,description,quantity,invoicedate,unitprice,customerid,country', false) AS same_names,
  data_lines
FROM (
  SELECT file_name,
    max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\r$', '') END) AS header,
    CAST(count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '') AS BIGINT) AS data_lines
  FROM landed_csv GROUP BY file_name
)
