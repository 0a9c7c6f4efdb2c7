WITH bounds AS (
    SELECT request_id, date_trunc('month', read_date(start_date)) AS first_month,
           read_date(end_date) AS last_day
    FROM backfill_requests
),
months AS (
    SELECT request_id, first_month,
           CAST(unnest(generate_series(first_month, last_day, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM bounds
)
SELECT request_id, month AS snapshot_date,
       CAST(date_diff('month', first_month, month) + 1 AS INTEGER) AS month_no,
       (SELECT count(*) FROM raw_attributes r WHERE read_date(r.snapshot_date) = month) AS attribute_rows,
       (SELECT count(*) FROM raw_financials r WHERE read_date(r.snapshot_date) = month) AS financial_rows,
       (SELECT count(*) FROM raw_clickstream r WHERE read_date(r.snapshot_date) = month) AS clickstream_rows
FROM months
