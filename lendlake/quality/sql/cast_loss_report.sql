-- uses: bronze_clickstream, judged_financials
WITH kept_cells AS (
    SELECT 'clickstream' AS feed, snapshot_date, column_name, text, read_integer(text) IS NULL AS is_null
    FROM bronze_clickstream UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^fe_')))
    UNION ALL
    SELECT 'financials', raw.snapshot_date, unnest([
        {name: 'annual_income', text: raw.annual_income, is_null: annual_income IS NULL},
        {name: 'outstanding_debt', text: raw.outstanding_debt, is_null: outstanding_debt IS NULL},
        {name: 'credit_history_age', text: raw.credit_history_age, is_null: credit_history_age IS NULL},
        {name: 'total_emi_per_month', text: raw.total_emi_per_month, is_null: total_emi_per_month IS NULL},
        {name: 'amount_invested_monthly', text: raw.amount_invested_monthly,
         is_null: amount_invested_monthly IS NULL}
    ], recursive := true)
    FROM judged_financials
    WHERE len(broken) = 0 AND raw.record_id IS NULL
)
SELECT feed, column_name, snapshot_date, count(*) AS kept_rows, count(*) - count(text) AS missing_cells,
       count(text) FILTER (is_null) AS lost_cells, min(text) FILTER (is_null) AS example_text
FROM kept_cells
GROUP BY ALL
