-- uses: silver_loans
WITH chosen AS (
    SELECT * FROM silver_loans
    QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date
        ORDER BY overdue_amt DESC NULLS LAST, due_amt DESC NULLS LAST, paid_amt DESC NULLS LAST) = 1
)
SELECT now.loan_id, now.snapshot_date,
       CAST(greatest(earlier.overdue_amt + now.due_amt - now.paid_amt, 0) AS DECIMAL(18, 2)) AS expected_overdue,
       CAST(now.overdue_amt AS DECIMAL(18, 2)) AS reported_overdue,
       CAST(reported_overdue - expected_overdue AS DECIMAL(18, 2)) AS difference
FROM chosen now
JOIN chosen earlier
    ON earlier.loan_id = now.loan_id AND earlier.snapshot_date + INTERVAL 1 MONTH = now.snapshot_date
WHERE earlier.overdue_amt + now.due_amt - now.paid_amt IS NOT NULL AND difference <> 0
