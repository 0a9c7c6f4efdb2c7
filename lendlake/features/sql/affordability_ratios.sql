-- uses: silver_financials
WITH burdens AS (
    SELECT customer_id, snapshot_date,
           IF(annual_income > 0, outstanding_debt::DOUBLE / annual_income::DOUBLE, NULL) AS debt_to_income,
           IF(monthly_inhand_salary > 0, total_emi_per_month::DOUBLE / monthly_inhand_salary::DOUBLE, NULL)
               AS emi_to_salary
    FROM silver_financials
)
SELECT *, CASE WHEN debt_to_income IS NOT NULL THEN
              cume_dist() OVER (PARTITION BY snapshot_date, debt_to_income IS NULL ORDER BY debt_to_income)
          END AS debt_percentile
FROM burdens
