-- uses: reporting_months, raw_sizes, bronze_rows, feature_store_backfill
WITH stored AS (
    SELECT 'bronze' AS layer, feed AS table_name, snapshot_date FROM bronze_rows
    UNION ALL SELECT 'silver', 'attributes', snapshot_date FROM silver_attributes
    UNION ALL SELECT 'silver', 'financials', snapshot_date FROM silver_financials
    UNION ALL SELECT 'silver', 'clickstream', snapshot_date FROM silver_clickstream
    UNION ALL SELECT 'gold', 'feature_store', snapshot_date FROM feature_store_backfill
),
steps AS (
    SELECT 'bronze' AS layer, feed AS table_name, NULL AS from_layer, feed AS from_table FROM raw_sizes
    UNION ALL SELECT 'silver', feed, 'bronze', feed FROM raw_sizes
    UNION ALL SELECT 'gold', 'feature_store', 'silver', 'clickstream'
),
counts AS (SELECT layer, table_name, snapshot_date, count(*) AS n FROM stored GROUP BY ALL)
SELECT s.layer, s.table_name, m.snapshot_date,
       IF(s.layer = 'bronze', feed_rows, coalesce(came.n, 0)) AS rows_in,
       coalesce(went.n, 0) AS rows_out
FROM steps s
JOIN raw_sizes ON feed = from_table
JOIN reporting_months m ON true
LEFT JOIN counts came
    ON came.layer = from_layer AND came.table_name = from_table AND came.snapshot_date = m.snapshot_date
LEFT JOIN counts went
    ON went.layer = s.layer AND went.table_name = s.table_name AND went.snapshot_date = m.snapshot_date
