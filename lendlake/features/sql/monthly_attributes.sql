-- uses: silver_attributes
-- The one profile that stands for a customer and month.
SELECT DISTINCT ON (customer_id, attributes_date) customer_id, snapshot_date AS attributes_date, age, occupation
FROM silver_attributes
WHERE customer_id IS NOT NULL
ORDER BY ALL DESC NULLS LAST
