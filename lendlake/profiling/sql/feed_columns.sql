-- The columns of each raw feed, in order.
SELECT 'attributes' AS feed, column_name, CAST(row_number() OVER () AS INTEGER) AS position
FROM (DESCRIBE raw_attributes)
UNION ALL
SELECT 'financials' AS feed, column_name, CAST(row_number() OVER () AS INTEGER) AS position
FROM (DESCRIBE raw_financials)
UNION ALL
SELECT 'clickstream' AS feed, column_name, CAST(row_number() OVER () AS INTEGER) AS position
FROM (DESCRIBE raw_clickstream)
UNION ALL
SELECT 'loans' AS feed, column_name, CAST(row_number() OVER () AS INTEGER) AS position
FROM (DESCRIBE raw_loans)
