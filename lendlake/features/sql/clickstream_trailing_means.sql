-- uses: silver_clickstream
SELECT m.customer_id, m.snapshot_date, count(*) AS window_rows,
       CAST(count(DISTINCT c.snapshot_date) AS INTEGER) AS months_seen, avg(COLUMNS('^fe_.*')) AS "\0_mean"
FROM (SELECT DISTINCT customer_id, snapshot_date FROM silver_clickstream) m
JOIN silver_clickstream c
    ON c.customer_id = m.customer_id AND date_diff('month', c.snapshot_date, m.snapshot_date) BETWEEN 0 AND 5
GROUP BY m.customer_id, m.snapshot_date
