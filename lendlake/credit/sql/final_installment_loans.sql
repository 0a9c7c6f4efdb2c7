-- uses: silver_loans
SELECT loan_id, customer_id, loan_start_date, snapshot_date, mob, dpd, overdue_amt, balance,
       IF(dpd >= 30, 1, 0) AS dpd_flag
FROM silver_loans
WHERE loan_start_date < DATE '2024-01-01' AND installment_num = 10
