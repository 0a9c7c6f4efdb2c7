-- uses: silver_loans
WITH observed AS (
    SELECT loan_id, CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob, dpd,
           min(mob) FILTER (dpd >= 30) OVER (PARTITION BY loan_id, date_trunc('month', loan_start_date)) AS first_bad
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND mob >= 0
)
SELECT vintage, mob, count(DISTINCT loan_id) AS loans,
       count(DISTINCT loan_id) FILTER (dpd >= 30) AS bad_loans,
       count(DISTINCT loan_id) FILTER (first_bad <= mob) AS ever_bad_loans,
       bad_loans / loans AS bad_rate, ever_bad_loans / loans AS ever_bad_rate
FROM observed
GROUP BY vintage, mob
