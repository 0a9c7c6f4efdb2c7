-- uses: valid_financials
SELECT * EXCLUDE (record_id, received_at)
FROM valid_financials
WHERE (record_id IS NOT NULL) = (snapshot_date = DATE '2024-06-01')
  AND snapshot_date <> DATE '2024-07-01'
