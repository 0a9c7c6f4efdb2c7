-- uses: labelled_features
WITH cells AS (
    SELECT * FROM (
        SELECT label, COLUMNS(* EXCLUDE (loan_id, customer_id, loan_start_date, label, financials_date,
            attributes_date, clickstream_date, type_of_loan, credit_mix, payment_of_min_amount,
            payment_behaviour, occupation))::DOUBLE
        FROM labelled_features
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
),
ordered AS (SELECT feature, list(value ORDER BY value) FILTER (value IS NOT NULL) AS sorted FROM cells GROUP BY ALL),
cuts AS (SELECT feature, [sorted[(k * len(sorted) + 4) // 5] FOR k IN range(1, 5)] AS cuts FROM ordered),
binned AS (
    SELECT feature, IF(value IS NULL, NULL, len([cut FOR cut IN cuts IF cut < value])) AS bin, label
    FROM cells JOIN cuts USING (feature)
),
smoothed AS (
    SELECT feature, bin, count(*) AS n, count(*) FILTER (label = 1) + 0.5::DOUBLE AS bad,
           count(*) FILTER (label = 0) + 0.5::DOUBLE AS good
    FROM binned
    GROUP BY feature, bin
),
shares AS (
    SELECT *, bad / sum(bad) OVER (PARTITION BY feature) AS bad_share,
           good / sum(good) OVER (PARTITION BY feature) AS good_share
    FROM smoothed
)
SELECT feature, CAST(count(*) AS INTEGER) AS bins, coalesce(max(n) FILTER (bin IS NULL), 0) AS null_rows,
       sum((good_share - bad_share) * ln(good_share / bad_share)) AS information_value
FROM shares
GROUP BY feature
