-- Cleaned loan rows of the feed (no record_id) and of the late records, each record once.
WITH typed AS (
    SELECT nullif(loan_id, '') AS loan_id, repair_id(customer_id) AS customer_id,
           read_date(loan_start_date) AS loan_start_date,
           read_integer(installment_num) AS installment_num,
           read_cents(COLUMNS(['due_amt', 'paid_amt', 'overdue_amt', 'balance'])),
           read_date(snapshot_date) AS snapshot_date, record_id, received_at
    FROM (SELECT * FROM raw_loans UNION ALL BY NAME SELECT DISTINCT * FROM late_loans)
),
aged AS (
    SELECT *, CAST(date_diff('month', loan_start_date, snapshot_date) AS INTEGER) AS mob,
           CAST(IF(overdue_amt > 0 AND due_amt > 0,
                   least((CAST(overdue_amt * 100 AS BIGINT) - 1) // CAST(due_amt * 100 AS BIGINT) + 1, 1200),
                   0) AS INTEGER) AS arrears
    FROM typed
    WHERE is_reported(snapshot_date)
)
SELECT *, CAST(snapshot_date - CAST(snapshot_date - to_months(arrears) AS DATE) AS INTEGER) AS dpd
FROM aged
