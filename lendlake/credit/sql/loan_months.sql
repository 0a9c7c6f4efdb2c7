-- uses: silver_loans
-- One row per loan and month, with the highest values among its rows.
SELECT loan_id, snapshot_date, least(max(arrears), 4) AS state, max(dpd) AS dpd, max(mob) AS mob,
       max(balance) AS balance
FROM silver_loans
WHERE loan_id IS NOT NULL
GROUP BY loan_id, snapshot_date
