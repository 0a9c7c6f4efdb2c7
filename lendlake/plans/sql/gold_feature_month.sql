-- uses: feature_store_backfill
SELECT * FROM feature_store_backfill WHERE snapshot_date = DATE '2024-06-01'
