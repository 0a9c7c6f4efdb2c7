-- The attributes feed's rows of the reporting months, with empty text as null.
SELECT * FROM (
    SELECT nullif(COLUMNS(* EXCLUDE (snapshot_date)), ''), read_date(snapshot_date) AS snapshot_date
    FROM raw_attributes
)
WHERE is_reported(snapshot_date)
