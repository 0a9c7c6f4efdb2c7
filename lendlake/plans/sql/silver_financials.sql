-- uses: valid_financials
SELECT * EXCLUDE (record_id, received_at) FROM valid_financials WHERE record_id IS NULL
