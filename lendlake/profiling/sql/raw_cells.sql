-- Every cell of the four raw feeds, with the date of its row.
SELECT 'attributes' AS feed, day, column_name, value
FROM (SELECT read_date(snapshot_date) AS day, * FROM raw_attributes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))
UNION ALL
SELECT 'financials' AS feed, day, column_name, value
FROM (SELECT read_date(snapshot_date) AS day, * FROM raw_financials)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))
UNION ALL
SELECT 'clickstream' AS feed, day, column_name, value
FROM (SELECT read_date(snapshot_date) AS day, * FROM raw_clickstream)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))
UNION ALL
SELECT 'loans' AS feed, day, column_name, value
FROM (SELECT read_date(snapshot_date) AS day, * FROM raw_loans)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (day))))
