-- uses: raw_cells
WITH needs AS (
    SELECT feed, column_name, day,
           CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL THEN 1
                WHEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL THEN 2
                WHEN read_number(value) IS NOT NULL THEN 3
                WHEN value <> '' THEN 4 END AS width
    FROM raw_cells
    WHERE feed <> 'loans' AND column_name <> 'snapshot_date'
),
whole AS (SELECT feed, column_name, coalesce(max(width), 4) AS feed_width FROM needs GROUP BY feed, column_name)
SELECT feed, column_name, day AS snapshot_date,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
       ['int', 'bigint', 'double', 'string'][feed_width] AS feed_type,
       coalesce(max(width), 4) <> feed_width AS differs
FROM needs JOIN whole USING (feed, column_name)
WHERE is_reported(day)
GROUP BY feed, column_name, day, feed_width
