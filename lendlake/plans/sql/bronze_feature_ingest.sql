-- uses: reporting_months, raw_sizes, bronze_rows
WITH measured AS (
    SELECT feed, snapshot_date, list_append(texts, customer_id) AS texts FROM bronze_rows
)
SELECT s.feed, m.snapshot_date, s.feed_rows, count(b.feed) AS landed_rows,
       CAST(coalesce(sum(len(texts) - list_count(texts)), 0) AS BIGINT) AS null_cells,
       CAST(coalesce(sum(list_sum([length(text) FOR text IN texts])), 0) AS BIGINT) AS text_chars
FROM raw_sizes s
JOIN reporting_months m ON true
LEFT JOIN measured b ON b.feed = s.feed AND b.snapshot_date = m.snapshot_date
GROUP BY ALL
