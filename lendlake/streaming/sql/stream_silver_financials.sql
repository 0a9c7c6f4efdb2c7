-- uses: silver_financials, financials_quarantine
SELECT snapshot_date, count(frequent_late_payer) AS silver_rows, count(failed_count) AS quarantined_rows,
       count(*) FILTER (frequent_late_payer = 1) AS late_payers,
       count(*) FILTER (is_min_payment_only = 1) AS min_payers
FROM (
    SELECT snapshot_date, frequent_late_payer, is_min_payment_only FROM silver_financials
    UNION ALL BY NAME
    SELECT snapshot_date, failed_count FROM financials_quarantine
)
GROUP BY snapshot_date
