-- uses: silver_clickstream, silver_financials
WITH cells AS (
    SELECT * FROM (SELECT snapshot_date, COLUMNS('^fe_')::DOUBLE FROM silver_clickstream)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
    UNION ALL
    SELECT * FROM (
        SELECT snapshot_date,
               COLUMNS(['annual_income', 'interest_rate', 'outstanding_debt', 'credit_utilization_ratio'])::DOUBLE
        FROM silver_financials
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
),
baselines AS (
    SELECT feature, list(value ORDER BY value) AS sorted
    FROM cells
    WHERE year(snapshot_date) = 2023 AND value IS NOT NULL
    GROUP BY feature
),
cuts AS (SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baselines),
binned AS (
    SELECT feature, IF(year(snapshot_date) = 2023, NULL, snapshot_date) AS period,
           IF(value IS NULL, 10, len([cut FOR cut IN cuts IF cut < value])) AS bin
    FROM cells JOIN cuts USING (feature)
),
shares AS (
    SELECT feature, period, slot, count(*) AS row_count,
           (count(*) FILTER (bin = slot) + 0.5::DOUBLE) / (count(*) + 5.5::DOUBLE) AS share
    FROM binned JOIN range(11) slots(slot) ON true
    GROUP BY feature, period, slot
)
SELECT feature, now.period AS snapshot_date, now.row_count,
       sum((now.share - base.share) * ln(now.share / base.share)) AS psi
FROM shares now JOIN shares base USING (feature, slot)
WHERE now.period IS NOT NULL AND base.period IS NULL
GROUP BY ALL
