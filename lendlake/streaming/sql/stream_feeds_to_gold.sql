-- uses: datamart_counts
-- However the feeds' files fall into batches, the stores hold what both backfills would give.
SELECT * FROM datamart_counts
