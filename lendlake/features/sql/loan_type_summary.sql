-- uses: silver_financials
WITH listed AS (
    SELECT *, unnest(list_distinct([
        translate(regexp_replace(item, '^ +| +$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR item IN string_split(type_of_loan, ',')
    ])) AS loan_type
    FROM silver_financials
)
SELECT snapshot_date, loan_type, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       avg(frequent_late_payer) AS late_payer_rate, avg(interest_rate::DOUBLE) AS mean_interest_rate
FROM listed
WHERE loan_type <> ''
GROUP BY ALL
