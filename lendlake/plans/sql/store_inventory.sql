-- uses: feature_store_backfill, gold_label_store
WITH columns AS (
    SELECT 'silver_attributes' AS store, * FROM (
        SELECT count(*) AS row_count, count(DISTINCT snapshot_date) AS month_count,
               {dtype: typeof(any_value(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
        FROM silver_attributes
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (row_count, month_count))))
    UNION ALL BY NAME
    SELECT 'silver_financials' AS store, * FROM (
        SELECT count(*) AS row_count, count(DISTINCT snapshot_date) AS month_count,
               {dtype: typeof(any_value(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
        FROM silver_financials
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (row_count, month_count))))
    UNION ALL BY NAME
    SELECT 'silver_clickstream' AS store, * FROM (
        SELECT count(*) AS row_count, count(DISTINCT snapshot_date) AS month_count,
               {dtype: typeof(any_value(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
        FROM silver_clickstream
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (row_count, month_count))))
    UNION ALL BY NAME
    SELECT 'silver_loans' AS store, * FROM (
        SELECT count(*) AS row_count, count(DISTINCT snapshot_date) AS month_count,
               {dtype: typeof(any_value(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
        FROM silver_loans
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (row_count, month_count))))
    UNION ALL BY NAME
    SELECT 'gold_feature_store' AS store, * FROM (
        SELECT count(*) AS row_count, count(DISTINCT snapshot_date) AS month_count,
               {dtype: typeof(any_value(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
        FROM feature_store_backfill
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (row_count, month_count))))
    UNION ALL BY NAME
    SELECT 'gold_label_store' AS store, * FROM (
        SELECT count(*) AS row_count, count(DISTINCT snapshot_date) AS month_count,
               {dtype: typeof(any_value(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
        FROM gold_label_store
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(* EXCLUDE (row_count, month_count))))
)
SELECT store, column_name,
       CASE facts.dtype WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(facts.dtype) END
           AS data_type,
       row_count, CAST(count(*) OVER (PARTITION BY store) AS INTEGER) AS column_count,
       CAST(month_count AS INTEGER) AS month_count, row_count - facts.filled AS null_count
FROM columns
