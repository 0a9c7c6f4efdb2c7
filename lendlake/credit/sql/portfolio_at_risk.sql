-- uses: silver_loans
WITH chosen AS (
    SELECT * FROM silver_loans
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date
        ORDER BY dpd DESC, balance DESC NULLS LAST, overdue_amt DESC NULLS LAST) = 1
),
bands AS (
    SELECT snapshot_date,
           CASE WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59'
                WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS dpd_band,
           count(*) AS loans,
           CAST(coalesce(sum(balance), 0) AS DECIMAL(24, 2)) AS total_balance,
           CAST(coalesce(sum(overdue_amt), 0) AS DECIMAL(24, 2)) AS total_overdue
    FROM chosen
    GROUP BY ALL
)
SELECT *, total_balance / nullif(sum(total_balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share
FROM bands
