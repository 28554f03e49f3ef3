-- Each product's prices with the days on which they held.
WITH sold AS (
  SELECT stockcode, CAST(timezone('UTC', "timestamp") AS DATE) AS day, unitprice, count(*) AS n FROM published_lines
  WHERE "timestamp" IS NOT NULL AND stockcode <> '00000' AND unitprice > 0 AND isfinite(unitprice) GROUP BY ALL
), daily AS (
  SELECT stockcode, day, unitprice FROM sold QUALIFY row_number() OVER (PARTITION BY stockcode, day ORDER BY n DESC, unitprice) = 1
), begins AS (
  SELECT *, coalesce(lag(unitprice) OVER (PARTITION BY stockcode ORDER BY day) <> unitprice, true) AS new FROM daily
), runs AS (
  SELECT *, count(*) FILTER (new) OVER (PARTITION BY stockcode ORDER BY day) AS run FROM begins
), periods AS (
  SELECT stockcode, min(day) AS valid_from, unitprice, count(*) AS sales_days FROM runs GROUP BY stockcode, run, unitprice
), history AS (
  SELECT stockcode, valid_from, CAST(lead(valid_from) OVER (PARTITION BY stockcode ORDER BY valid_from) - 1 AS DATE) AS valid_to, unitprice, sales_days FROM periods
)
SELECT * FROM history
