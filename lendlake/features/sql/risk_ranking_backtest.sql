-- uses: labelled_features
-- Compares every loan with every other of its vintage, which only small tables allow.
WITH scored AS (
    SELECT loan_id, CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, interest_rate AS score, label
    FROM labelled_features
    WHERE interest_rate IS NOT NULL
),
compared AS (
    SELECT vintage, own.loan_id, own.label,
           avg((sign(own.score - other.score) + 1) / 2) FILTER (other.label = 0) AS beats_good,
           avg((other.score <= own.score)::INTEGER) FILTER (other.label = 1)
               - avg((other.score <= own.score)::INTEGER) FILTER (other.label = 0) AS gap
    FROM scored own JOIN scored other USING (vintage)
    GROUP BY ALL
)
SELECT vintage, count(*) AS loans, count(*) FILTER (label = 1) AS bad_loans,
       avg(beats_good) FILTER (label = 1) AS auc, max(abs(gap)) AS ks
FROM compared
GROUP BY vintage
