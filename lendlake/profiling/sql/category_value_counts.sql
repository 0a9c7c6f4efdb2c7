-- uses: raw_cells
SELECT column_name, value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS position
FROM raw_cells
WHERE value <> ''
  AND column_name IN ('occupation', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour', 'type_of_loan')
GROUP BY column_name, value
