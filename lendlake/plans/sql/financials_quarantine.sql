-- uses: judged_financials
SELECT * EXCLUDE (record_id, received_at) REPLACE (repair_id(customer_id) AS customer_id)
FROM (
    SELECT unnest(raw), array_to_string(broken, ',') AS failed_rules,
           CAST(len(broken) AS INTEGER) AS failed_count
    FROM judged_financials
    WHERE len(broken) > 0 AND raw.record_id IS NULL
)
