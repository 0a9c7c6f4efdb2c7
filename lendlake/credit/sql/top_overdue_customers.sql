-- uses: silver_loans
WITH owed AS (
    SELECT snapshot_date, customer_id, loan_id, max(overdue_amt) AS amount, max(dpd) AS dpd
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND overdue_amt > 0
    GROUP BY ALL
)
SELECT snapshot_date,
       CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY sum(amount) DESC, customer_id) AS INTEGER)
           AS position,
       customer_id, CAST(sum(amount) AS DECIMAL(24, 2)) AS total_overdue, count(*) AS overdue_loans,
       max(dpd) AS worst_dpd
FROM owed
GROUP BY snapshot_date, customer_id
QUALIFY position <= 100
