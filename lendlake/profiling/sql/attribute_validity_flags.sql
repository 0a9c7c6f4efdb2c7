-- uses: blank_texts
WITH filled AS (
    SELECT CASE WHEN NOT list_contains(texts, COLUMNS(* EXCLUDE (texts))) THEN COLUMNS(* EXCLUDE (texts)) END
    FROM (SELECT *, (SELECT list(text) FROM blank_texts) AS texts FROM raw_attributes)
),
typed AS (
    SELECT * REPLACE (read_number(split_part(age, '_', 1)) AS age, read_date(snapshot_date) AS snapshot_date)
    FROM filled
)
SELECT *, coalesce(age BETWEEN 18 AND 99, false) AS is_age_valid,
       regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}') AS is_ssn_valid
FROM typed
