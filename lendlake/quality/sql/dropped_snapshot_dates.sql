-- uses: raw_keys
WITH texts AS (
    SELECT feed, coalesce(snapshot_date, '') AS date_text, count(*) AS row_count FROM raw_keys GROUP BY ALL
),
rewritten AS (
    SELECT *, read_date(date_text) AS strict_date,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN replace(date_text, '/', '-')
                WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN array_to_string(list_reverse(string_split(date_text, '/')), '-') END AS hyphenated
    FROM texts
)
SELECT feed, date_text, coalesce(strict_date, read_date(hyphenated)) AS parsed_date,
       CASE WHEN date_text = '' THEN 'missing'
            WHEN parsed_date IS NULL THEN 'unreadable'
            WHEN strict_date IS NULL THEN 'other_layout'
            WHEN day(strict_date) > 1 THEN 'mid_month'
            ELSE 'out_of_range' END AS reason,
       row_count
FROM rewritten
WHERE NOT is_reported(strict_date)
