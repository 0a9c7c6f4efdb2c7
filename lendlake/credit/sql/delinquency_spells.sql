-- uses: loan_months
WITH behind AS (
    SELECT *, snapshot_date - to_months(CAST(row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS INTEGER))
               AS island
    FROM loan_months
    WHERE state > 0
),
spells AS (
    SELECT loan_id, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month,
           CAST(count(*) AS INTEGER) AS months, max(dpd) AS peak_dpd
    FROM behind
    GROUP BY loan_id, island
)
SELECT *, CAST(row_number() OVER (PARTITION BY loan_id ORDER BY first_month) AS INTEGER) AS spell_no,
       EXISTS (SELECT 1 FROM loan_months next
               WHERE next.loan_id = spells.loan_id AND next.snapshot_date = last_month + INTERVAL 1 MONTH) AS cured
FROM spells
