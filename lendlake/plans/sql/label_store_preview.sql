-- uses: gold_label_store
SELECT CAST(row_number() OVER (ORDER BY snapshot_date, loan_id NULLS LAST, customer_id NULLS LAST, label)
            AS INTEGER) AS position, *
FROM gold_label_store
QUALIFY position <= 20
