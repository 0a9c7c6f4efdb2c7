-- uses: bronze_attributes
SELECT * FROM (
    SELECT repair_id(customer_id) AS customer_id, read_integer(replace(age, '_', '')) AS age,
           occupation, snapshot_date
    FROM bronze_attributes
)
WHERE age BETWEEN 18 AND 99
