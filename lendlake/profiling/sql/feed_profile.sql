-- uses: feed_columns, filled_cells
WITH sizes AS (SELECT feed, column_name, count(*) AS n FROM raw_cells GROUP BY ALL),
filled AS (
    SELECT feed, column_name, count(*) AS n,
           CASE WHEN count(number) < count(*) THEN 'text'
                WHEN bool_or(regexp_matches(value, '[.eE]')) THEN 'decimal'
                ELSE 'integer' END AS kind
    FROM filled_cells
    GROUP BY feed, column_name
)
SELECT feed, column_name, position, coalesce(sizes.n, 0) AS row_count,
       CAST(count(*) OVER (PARTITION BY feed) AS INTEGER) AS column_count,
       coalesce(kind, 'empty') AS kind, row_count - coalesce(filled.n, 0) AS blank_cells,
       CAST(sum(blank_cells) OVER (PARTITION BY feed) AS BIGINT) AS feed_blank_cells
FROM feed_columns
LEFT JOIN sizes USING (feed, column_name)
LEFT JOIN filled USING (feed, column_name)
