WITH records AS (
    SELECT 'financials' AS feed, record_id, received_at, read_date(snapshot_date) AS day FROM late_financials
    UNION
    SELECT 'loans', record_id, received_at, read_date(snapshot_date) FROM late_loans
)
SELECT feed, CAST(date_trunc('week', received_at) AS DATE) AS week_start, count(*) AS records,
       count(*) - count(day) AS undated_records, min(day) AS oldest_snapshot,
       CAST(max(CAST(received_at AS DATE) - day) AS INTEGER) AS max_lag_days
FROM records
GROUP BY feed, week_start
