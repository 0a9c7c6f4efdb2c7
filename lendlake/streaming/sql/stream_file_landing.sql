-- uses: upload_records
WITH originals AS (
    SELECT min(file_id) AS file_id
    FROM feed_files
    WHERE feed IN ('attributes', 'financials', 'clickstream', 'loans')
    GROUP BY feed, file_name, content
),
dated AS (
    SELECT feed, file_id, cell['customer_id'] AS customer_id, read_date(cell['snapshot_date']) AS snapshot_date
    FROM upload_records JOIN originals USING (file_id)
)
SELECT feed, snapshot_date, count(DISTINCT file_id) AS files, count(*) AS landed_rows,
       count(DISTINCT customer_id) AS customers
FROM dated
WHERE is_reported(snapshot_date)
GROUP BY ALL
