-- uses: bronze_rows
SELECT feed, id AS customer_id, snapshot_date, count(*) AS row_count, count(DISTINCT texts) AS distinct_rows,
       CAST(count(DISTINCT spelling) AS INTEGER) AS id_spellings
FROM (SELECT feed, snapshot_date, texts, customer_id AS spelling, repair_id(customer_id) AS id FROM bronze_rows)
WHERE id IS NOT NULL
GROUP BY feed, id, snapshot_date
HAVING count(*) > 1
