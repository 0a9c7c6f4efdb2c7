-- uses: silver_clickstream
-- The mean web activity of a customer and month.
SELECT customer_id, snapshot_date AS clickstream_date, avg(COLUMNS('^fe_'))
FROM silver_clickstream
WHERE customer_id IS NOT NULL
GROUP BY customer_id, snapshot_date
