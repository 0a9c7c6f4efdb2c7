-- uses: loan_months
SELECT now.snapshot_date, earlier.state AS from_state, now.state AS to_state, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY now.snapshot_date, earlier.state) AS roll_rate
FROM loan_months now
JOIN loan_months earlier
    ON earlier.loan_id = now.loan_id AND earlier.snapshot_date + INTERVAL 1 MONTH = now.snapshot_date
GROUP BY now.snapshot_date, earlier.state, now.state
