-- uses: silver_financials
WITH widened AS (
    SELECT customer_id, snapshot_date,
           CAST(COLUMNS(['annual_income', 'num_bank_accounts', 'num_credit_card', 'num_of_loan',
               'num_of_delayed_payment', 'num_credit_inquiries', 'total_emi_per_month']) AS DOUBLE)
    FROM silver_financials
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_date, column_name ORDER BY value) AS upto,
           count(*) OVER (PARTITION BY snapshot_date, column_name) AS total
    FROM widened UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id, snapshot_date))))
),
quartiled AS (
    SELECT customer_id, snapshot_date, column_name, value,
           min(value) FILTER (4 * upto >= total) OVER month AS q1,
           min(value) FILTER (4 * upto >= 3 * total) OVER month AS q3
    FROM ranked
    WINDOW month AS (PARTITION BY snapshot_date, column_name)
)
SELECT *, IF(value < q1, 'low', 'high') AS side
FROM quartiled
WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
