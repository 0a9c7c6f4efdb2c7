-- uses: silver_loans
SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob, count(*) AS observations,
       count(*) FILTER (dpd >= 30) AS bad_observations, bad_observations / observations AS bad_rate
FROM silver_loans
WHERE mob IS NOT NULL
GROUP BY vintage, mob
