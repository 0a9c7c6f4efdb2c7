-- uses: reporting_months, feature_store_backfill, gold_label_store
-- The rows per month in the silver and gold stores after both backfills.
SELECT snapshot_date,
       (SELECT count(*) FROM silver_attributes t WHERE t.snapshot_date = m.snapshot_date) AS attribute_rows,
       (SELECT count(*) FROM silver_financials t WHERE t.snapshot_date = m.snapshot_date) AS financial_rows,
       (SELECT count(*) FROM silver_clickstream t WHERE t.snapshot_date = m.snapshot_date) AS clickstream_rows,
       (SELECT count(*) FROM silver_loans t WHERE t.snapshot_date = m.snapshot_date) AS loan_rows,
       (SELECT count(*) FROM feature_store_backfill t WHERE t.snapshot_date = m.snapshot_date) AS gold_rows,
       (SELECT count(frequent_late_payer) FROM feature_store_backfill t
        WHERE t.snapshot_date = m.snapshot_date) AS gold_with_financials,
       (SELECT count(age) FROM feature_store_backfill t
        WHERE t.snapshot_date = m.snapshot_date) AS gold_with_attributes,
       (SELECT count(*) FROM gold_label_store t WHERE t.snapshot_date = m.snapshot_date) AS label_rows,
       (SELECT count(*) FROM gold_label_store t WHERE t.snapshot_date = m.snapshot_date AND label = 1) AS bad_labels
FROM reporting_months m
