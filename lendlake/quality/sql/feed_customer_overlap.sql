-- uses: silver_attributes, silver_financials, silver_clickstream, silver_loans
WITH everyone AS (
    SELECT customer_id FROM silver_attributes UNION SELECT customer_id FROM silver_financials
    UNION SELECT customer_id FROM silver_clickstream UNION SELECT customer_id FROM silver_loans
),
flagged AS (
    SELECT (customer_id IN (SELECT customer_id FROM silver_attributes)) IS TRUE AS in_attributes,
           (customer_id IN (SELECT customer_id FROM silver_financials)) IS TRUE AS in_financials,
           (customer_id IN (SELECT customer_id FROM silver_clickstream)) IS TRUE AS in_clickstream,
           (customer_id IN (SELECT customer_id FROM silver_loans)) IS TRUE AS in_loans
    FROM everyone
    WHERE customer_id IS NOT NULL
)
SELECT *, customers / sum(customers) OVER () AS share
FROM (SELECT *, count(*) AS customers FROM flagged GROUP BY ALL)
