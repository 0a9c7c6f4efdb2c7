-- uses: reporting_months, bronze_rows, silver_clickstream, silver_financials, silver_attributes
WITH sides AS (SELECT unnest(['financials', 'attributes']) AS side),
kept AS (
    SELECT 'financials' AS side, customer_id, snapshot_date FROM silver_financials
    UNION ALL SELECT 'attributes', customer_id, snapshot_date FROM silver_attributes
),
landed AS (SELECT feed AS side, repair_id(customer_id) AS customer_id, snapshot_date FROM bronze_rows),
spine AS (
    SELECT s.side, c.snapshot_date,
           (SELECT count(*) FROM kept k
            WHERE k.side = s.side AND k.customer_id = c.customer_id AND k.snapshot_date = c.snapshot_date) AS matches,
           EXISTS (SELECT 1 FROM landed l
            WHERE l.side = s.side AND l.customer_id = c.customer_id AND l.snapshot_date = c.snapshot_date) AS came
    FROM silver_clickstream c JOIN sides s ON true
),
unused AS (
    SELECT side, snapshot_date, count(*) AS n
    FROM kept ANTI JOIN silver_clickstream USING (customer_id, snapshot_date)
    GROUP BY ALL
)
SELECT side, snapshot_date, count(matches) AS spine_rows,
       count(*) FILTER (matches > 0) AS matched_rows,
       count(*) FILTER (matches = 0 AND came) AS rejected_rows,
       count(*) FILTER (NOT came) AS absent_rows,
       CAST(coalesce(sum(matches - 1) FILTER (matches > 0), 0) AS BIGINT) AS extra_rows,
       coalesce(max(unused.n), 0) AS unused_rows
FROM sides JOIN reporting_months ON true
LEFT JOIN spine USING (side, snapshot_date)
LEFT JOIN unused USING (side, snapshot_date)
GROUP BY side, snapshot_date
