-- uses: silver_loans
SELECT mob, count(*) AS observations, count(*) FILTER (dpd >= 30) AS bad_observations,
       bad_observations / observations AS bad_rate
FROM silver_loans
WHERE loan_start_date < DATE '2024-01-01'
GROUP BY mob
ORDER BY mob
