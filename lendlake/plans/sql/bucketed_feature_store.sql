-- uses: feature_store_backfill
SELECT * FROM feature_store_backfill
