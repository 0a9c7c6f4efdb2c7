-- uses: bronze_attributes, bronze_financials, bronze_clickstream
-- The landed rows of the feature feeds, with all cells but the id and the date as a list.
SELECT 'attributes' AS feed, snapshot_date, customer_id,
       list_value(*COLUMNS(* EXCLUDE (customer_id, snapshot_date))) AS texts
FROM bronze_attributes
UNION ALL
SELECT 'financials', snapshot_date, customer_id, list_value(*COLUMNS(* EXCLUDE (customer_id, snapshot_date)))
FROM bronze_financials
UNION ALL
SELECT 'clickstream', snapshot_date, customer_id, list_value(*COLUMNS(* EXCLUDE (customer_id, snapshot_date)))
FROM bronze_clickstream
