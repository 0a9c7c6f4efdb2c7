-- uses: gold_label_store
WITH loans AS (
    SELECT loan_id, CAST(date_trunc('month', max(loan_start_date)) AS DATE) AS vintage, max(dpd) AS dpd
    FROM silver_loans
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id
)
SELECT vintage,
       CASE WHEN loan_id IN (SELECT loan_id FROM gold_label_store) THEN 'labelled'
            WHEN vintage IS NULL THEN 'no_start_date'
            WHEN vintage < DATE '2022-07-01' THEN 'matured_before_period'
            WHEN loan_id IN (SELECT loan_id FROM silver_loans WHERE mob < 6 AND balance = 0) THEN 'repaid_early'
            WHEN vintage > DATE '2024-06-01' THEN 'not_matured'
            ELSE 'month_missing' END AS status,
       count(*) AS loans, count(*) FILTER (dpd >= 30) AS ever_delinquent
FROM loans
GROUP BY vintage, status
