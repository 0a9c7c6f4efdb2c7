-- uses: silver_loans, monthly_financials, monthly_attributes, monthly_activity
WITH labels AS (
    SELECT loan_id, customer_id, loan_start_date, IF(dpd >= 30, 1, 0) AS label
    FROM silver_loans
    WHERE mob = 6 AND loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id
        ORDER BY dpd DESC, loan_start_date DESC, customer_id DESC NULLS LAST) = 1
)
SELECT l.*, f.* EXCLUDE (customer_id), a.* EXCLUDE (customer_id), c.* EXCLUDE (customer_id)
FROM labels l
ASOF LEFT JOIN monthly_financials f ON f.customer_id = l.customer_id AND l.loan_start_date >= financials_date
ASOF LEFT JOIN monthly_attributes a ON a.customer_id = l.customer_id AND l.loan_start_date >= attributes_date
ASOF LEFT JOIN monthly_activity c ON c.customer_id = l.customer_id AND l.loan_start_date >= clickstream_date
