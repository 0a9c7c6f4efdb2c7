-- uses: reporting_months, silver_clickstream, silver_attributes, valid_financials, loan_records
WITH closes AS (
    SELECT close_month, snapshot_date
    FROM (VALUES (DATE '2024-11-01'), (DATE '2024-12-01')) AS months(close_month)
    JOIN reporting_months ON snapshot_date <= close_month
),
finances AS (
    SELECT * FROM closes JOIN valid_financials USING (snapshot_date)
    WHERE record_id IS NULL OR (customer_id IS NOT NULL AND received_at < close_month + INTERVAL 1 MONTH)
    QUALIFY rank() OVER (
        PARTITION BY close_month, customer_id, snapshot_date
        ORDER BY received_at DESC NULLS LAST, record_id DESC) = 1
),
loans AS (
    SELECT * FROM closes JOIN loan_records USING (snapshot_date)
    WHERE record_id IS NULL OR (loan_id IS NOT NULL AND received_at < close_month + INTERVAL 1 MONTH)
    QUALIFY rank() OVER (
        PARTITION BY close_month, loan_id, snapshot_date
        ORDER BY received_at DESC NULLS LAST, record_id DESC) = 1
),
gold AS (
    SELECT * FROM closes JOIN silver_clickstream USING (snapshot_date)
    LEFT JOIN finances USING (close_month, snapshot_date, customer_id)
    LEFT JOIN silver_attributes USING (snapshot_date, customer_id)
)
SELECT close_month, snapshot_date,
       coalesce(f.n, 0) AS financial_rows, coalesce(f.corrected, 0) AS corrected_financials,
       coalesce(l.n, 0) AS loan_rows, coalesce(l.corrected, 0) AS corrected_loans,
       coalesce(g.n, 0) AS gold_rows, coalesce(g.matched, 0) AS gold_with_financials,
       CAST(coalesce(g.delay, 0) AS BIGINT) AS gold_delay_days,
       coalesce(l.labels, 0) AS label_rows, coalesce(l.bad, 0) AS bad_labels
FROM closes
LEFT JOIN (SELECT close_month, snapshot_date, count(*) AS n, count(record_id) AS corrected
           FROM finances GROUP BY ALL) f USING (close_month, snapshot_date)
LEFT JOIN (SELECT close_month, snapshot_date, count(*) AS n, count(record_id) AS corrected,
                  count(*) FILTER (mob = 6) AS labels, count(*) FILTER (mob = 6 AND dpd >= 30) AS bad
           FROM loans GROUP BY ALL) l USING (close_month, snapshot_date)
LEFT JOIN (SELECT close_month, snapshot_date, count(*) AS n, count(frequent_late_payer) AS matched,
                  sum(delay_from_due_date) AS delay
           FROM gold GROUP BY ALL) g USING (close_month, snapshot_date)
