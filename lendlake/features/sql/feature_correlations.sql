-- uses: feature_store_cells
WITH features AS (
    SELECT column_name AS feature FROM (DESCRIBE SELECT * FROM feature_store_backfill)
    WHERE column_type IN ('INTEGER', 'FLOAT')
),
filled AS MATERIALIZED (SELECT * FROM feature_store_cells WHERE value IS NOT NULL),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pair_rows,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM filled a JOIN filled b ON a.row_no = b.row_no AND a.feature < b.feature
    GROUP BY a.feature, b.feature
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(pair_rows, 0) AS pair_rows, correlation
FROM features a
JOIN features b ON a.feature < b.feature
LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature
