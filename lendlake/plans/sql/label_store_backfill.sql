-- uses: reporting_months, bronze_loans, silver_loans, gold_label_store
SELECT m.snapshot_date,
       (SELECT count(*) FROM bronze_loans b WHERE b.snapshot_date = m.snapshot_date) AS bronze_rows,
       (SELECT count(*) FROM silver_loans s WHERE s.snapshot_date = m.snapshot_date) AS silver_rows,
       count(label) AS label_rows,
       count(DISTINCT loan_id) AS labelled_loans,
       count(*) FILTER (label = 1) AS bad_labels
FROM reporting_months m
LEFT JOIN gold_label_store g ON g.snapshot_date = m.snapshot_date
GROUP BY m.snapshot_date
