-- uses: filled_cells
-- The counts and the most frequent value of every text column.
WITH counts AS (
    SELECT feed, column_name, value, number, count(*) AS n
    FROM filled_cells
    GROUP BY ALL
)
SELECT feed, column_name, CAST(sum(n) AS BIGINT) AS value_count, count(*) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM counts
GROUP BY feed, column_name
HAVING count(number) < count(*)
