-- uses: bronze_clickstream
SELECT repair_id(customer_id) AS customer_id, read_integer(COLUMNS('^fe_[0-9]+$')), snapshot_date
FROM bronze_clickstream
