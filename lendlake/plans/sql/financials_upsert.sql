-- uses: valid_financials
WITH winners AS (
    SELECT * FROM valid_financials
    WHERE record_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT * EXCLUDE (received_at) FROM winners
UNION ALL
SELECT * EXCLUDE (received_at)
FROM valid_financials ANTI JOIN winners USING (customer_id, snapshot_date)
WHERE record_id IS NULL
