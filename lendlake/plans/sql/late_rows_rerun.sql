-- uses: reporting_months, feature_store_backfill
WITH gold_after AS (
    SELECT c.snapshot_date, f.frequent_late_payer
    FROM silver_clickstream c
    LEFT JOIN valid_financials f ON f.customer_id = c.customer_id AND f.snapshot_date = c.snapshot_date
    LEFT JOIN silver_attributes a ON a.customer_id = c.customer_id AND a.snapshot_date = c.snapshot_date
),
late AS (
    SELECT m.snapshot_date, count(r.record_id) AS late_rows
    FROM reporting_months m
    LEFT JOIN financial_records r ON r.snapshot_date = m.snapshot_date
    GROUP BY ALL
)
SELECT snapshot_date, late_rows, late_rows > 0 AS rerun,
       (SELECT count(*) FROM silver_financials t WHERE t.snapshot_date = late.snapshot_date) AS silver_before,
       (SELECT count(*) FROM valid_financials t WHERE t.snapshot_date = late.snapshot_date) AS silver_after,
       (SELECT count(*) FROM feature_store_backfill t WHERE t.snapshot_date = late.snapshot_date) AS gold_before,
       (SELECT count(*) FROM gold_after t WHERE t.snapshot_date = late.snapshot_date) AS gold_after,
       (SELECT count(frequent_late_payer) FROM feature_store_backfill t
        WHERE t.snapshot_date = late.snapshot_date) AS matched_before,
       (SELECT count(frequent_late_payer) FROM gold_after t
        WHERE t.snapshot_date = late.snapshot_date) AS matched_after
FROM late
