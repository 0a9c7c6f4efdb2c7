-- uses: silver_clickstream, monthly_financials, monthly_attributes
SELECT c.customer_id, c.snapshot_date, c.* EXCLUDE (customer_id, snapshot_date),
       f.* EXCLUDE (customer_id, financials_date), age, occupation, financials_date, attributes_date
FROM silver_clickstream c
ASOF LEFT JOIN monthly_financials f ON f.customer_id = c.customer_id AND c.snapshot_date >= financials_date
ASOF LEFT JOIN monthly_attributes a ON a.customer_id = c.customer_id AND c.snapshot_date >= attributes_date
