-- uses: gold_label_store
WITH winners AS (
    SELECT * FROM loan_records
    WHERE record_id IS NOT NULL AND loan_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT loan_id, customer_id, snapshot_date, IF(dpd >= 30, 1, 0) AS label, 30 AS dpd_threshold, mob,
       true AS corrected,
       (SELECT max(g.label) FROM gold_label_store g
        WHERE g.loan_id = winners.loan_id AND g.snapshot_date = winners.snapshot_date) AS previous_label
FROM winners
WHERE mob = 6
UNION ALL
SELECT *, false, NULL FROM gold_label_store ANTI JOIN winners USING (loan_id, snapshot_date)
