-- uses: valid_financials
SELECT * EXCLUDE (received_at)
FROM valid_financials
WHERE record_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY snapshot_date DESC, received_at DESC, record_id DESC) = 1
