-- uses: raw_keys, feed_columns
WITH days AS (SELECT feed, 1 AS row, read_date(snapshot_date) AS day FROM raw_keys)
SELECT feed, min(day) AS first_date, max(day) AS last_date, count(day) AS dated_rows,
       count(row) - count(day) AS undated_rows
FROM (SELECT feed FROM feed_columns WHERE column_name = 'snapshot_date')
LEFT JOIN days USING (feed)
GROUP BY feed
