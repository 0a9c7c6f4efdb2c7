-- uses: silver_loans, silver_financials
SELECT loan_id, l.customer_id, l.snapshot_date AS label_date, IF(dpd >= 30, 1, 0) AS label,
       f.snapshot_date AS financials_date, annual_income, interest_rate, outstanding_debt, frequent_late_payer
FROM silver_loans l
JOIN silver_financials f
    ON f.customer_id = l.customer_id AND f.snapshot_date = date_trunc('month', loan_start_date)
WHERE mob = 6
