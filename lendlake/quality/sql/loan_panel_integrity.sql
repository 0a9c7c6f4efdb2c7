-- uses: silver_loans
SELECT loan_id, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month,
       CAST(date_diff('month', first_month, last_month) + 1 - count(DISTINCT snapshot_date) AS INTEGER)
           AS missing_months,
       count(*) - count(DISTINCT snapshot_date) AS surplus_rows,
       count(*) FILTER (installment_num <> mob) AS off_schedule_rows,
       CAST(count(DISTINCT loan_start_date) AS INTEGER) AS start_dates,
       CAST(count(DISTINCT customer_id) AS INTEGER) AS customers
FROM silver_loans
WHERE loan_id IS NOT NULL
GROUP BY loan_id
HAVING missing_months + surplus_rows + off_schedule_rows > 0 OR start_dates <> 1 OR customers <> 1
