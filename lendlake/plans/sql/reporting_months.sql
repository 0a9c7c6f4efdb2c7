-- The 24 month starts of the reporting period.
SELECT CAST(month AS DATE) AS snapshot_date
FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months(month)
