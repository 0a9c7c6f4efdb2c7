-- uses: silver_financials
-- The one financial row that stands for a customer and month.
SELECT DISTINCT ON (customer_id, financials_date) customer_id, snapshot_date AS financials_date,
       * EXCLUDE (customer_id, snapshot_date)
FROM silver_financials
WHERE customer_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
