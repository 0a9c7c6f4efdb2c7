-- uses: silver_loans
WITH lives AS (
    SELECT coalesce(min(mob) FILTER (dpd >= 30), max(mob)) AS time, bool_or(dpd >= 30) AS is_event
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND loan_start_date >= DATE '2023-01-01' AND mob >= 0
    GROUP BY loan_id
),
steps AS (
    SELECT time AS mob, (SELECT count(*) FROM lives later WHERE later.time >= lives.time) AS at_risk,
           count(*) FILTER (is_event) AS events, count(*) FILTER (NOT is_event) AS censored
    FROM lives
    GROUP BY time
)
SELECT *, product(1 - events / at_risk) OVER (ORDER BY mob) AS survival FROM steps
