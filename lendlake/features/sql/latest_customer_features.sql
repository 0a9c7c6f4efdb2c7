-- uses: monthly_financials, monthly_attributes, monthly_activity
SELECT *
FROM (SELECT DISTINCT ON (customer_id) * FROM monthly_financials ORDER BY financials_date DESC)
FULL JOIN (SELECT DISTINCT ON (customer_id) * FROM monthly_attributes ORDER BY attributes_date DESC)
    USING (customer_id)
FULL JOIN (SELECT DISTINCT ON (customer_id) * FROM monthly_activity ORDER BY clickstream_date DESC)
    USING (customer_id)
