-- Landed financial rows of the feed (no record_id) and of the late records, each record once.
SELECT * FROM (
    SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date, record_id, received_at)), ''),
           read_date(snapshot_date) AS snapshot_date, record_id, received_at
    FROM (SELECT * FROM raw_financials UNION ALL BY NAME SELECT DISTINCT * FROM late_financials)
)
WHERE is_reported(snapshot_date)
