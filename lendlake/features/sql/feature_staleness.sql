-- uses: labelled_features
WITH ages AS (
    SELECT label, replace(column_name, '_date', '') AS source,
           CAST(date_diff('month', known_since, loan_start_date) AS INTEGER) AS months_old
    FROM labelled_features
    UNPIVOT INCLUDE NULLS (known_since FOR column_name IN (attributes_date, financials_date, clickstream_date))
)
SELECT source, months_old, count(*) AS loans, count(*) FILTER (label = 1) AS bad_loans,
       loans / (SELECT count(*) FROM labelled_features) AS share, bad_loans / loans AS bad_rate
FROM ages
GROUP BY source, months_old
