-- Lines per distinct description, NULL as one group.
SELECT Description, CAST(count(*) AS BIGINT) AS rows FROM invoice_lines GROUP BY Description
