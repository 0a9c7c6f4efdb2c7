-- The id and date text of every row of the four raw feeds.
SELECT 'attributes' AS feed, customer_id, snapshot_date FROM raw_attributes
UNION ALL
SELECT 'financials' AS feed, customer_id, snapshot_date FROM raw_financials
UNION ALL
SELECT 'clickstream' AS feed, customer_id, snapshot_date FROM raw_clickstream
UNION ALL
SELECT 'loans' AS feed, customer_id, snapshot_date FROM raw_loans
