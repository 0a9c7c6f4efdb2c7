-- uses: silver_loans
SELECT loan_id, customer_id, snapshot_date, IF(dpd >= 30, 1, 0) AS label, 30 AS dpd_threshold, mob
FROM silver_loans
WHERE mob = 6
