-- uses: loan_months
WITH counted_back AS (
    SELECT *, date_diff('month', snapshot_date, max(snapshot_date) OVER (PARTITION BY loan_id)) AS months_ago,
           count(*) FILTER (dpd > 0) OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) AS behind_since
    FROM loan_months
)
SELECT loan_id, max(snapshot_date) AS latest_month, arg_max(dpd, snapshot_date) AS current_dpd,
       max(dpd) AS worst_dpd, min(snapshot_date) FILTER (dpd >= 30) AS first_bad_month,
       CAST(count(*) AS INTEGER) AS months_seen,
       CAST(count(*) FILTER (behind_since = months_ago + 1) AS INTEGER) AS streak
FROM counted_back
GROUP BY loan_id
