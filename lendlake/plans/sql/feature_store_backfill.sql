-- uses: silver_clickstream, silver_financials, silver_attributes
SELECT c.customer_id, c.snapshot_date, c.* EXCLUDE (customer_id, snapshot_date),
       f.* EXCLUDE (customer_id, snapshot_date), a.age, a.occupation
FROM silver_clickstream c
LEFT JOIN silver_financials f ON f.customer_id = c.customer_id AND f.snapshot_date = c.snapshot_date
LEFT JOIN silver_attributes a ON a.customer_id = c.customer_id AND a.snapshot_date = c.snapshot_date
