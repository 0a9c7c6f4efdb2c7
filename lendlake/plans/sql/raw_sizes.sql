-- Rows in each whole feature feed.
SELECT 'attributes' AS feed, count(*) AS feed_rows FROM raw_attributes
UNION ALL SELECT 'financials', count(*) FROM raw_financials
UNION ALL SELECT 'clickstream', count(*) FROM raw_clickstream
