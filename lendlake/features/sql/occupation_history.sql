-- uses: silver_attributes
WITH observed AS (
    SELECT customer_id, snapshot_date, max(occupation) AS occupation
    FROM silver_attributes
    WHERE customer_id IS NOT NULL AND occupation IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY customer_id, occupation ORDER BY snapshot_date) AS run
    FROM observed
)
SELECT customer_id, min(snapshot_date) AS valid_from, lead(min(snapshot_date)) OVER versions AS valid_to,
       occupation, CAST(row_number() OVER versions AS INTEGER) AS version,
       CAST(count(*) AS INTEGER) AS months_observed
FROM runs
GROUP BY customer_id, occupation, run
WINDOW versions AS (PARTITION BY customer_id ORDER BY min(snapshot_date))
