-- uses: attribute_validity_flags
SELECT count(*) AS row_count,
       count(*) FILTER (is_age_valid) AS age_valid, count(*) FILTER (NOT is_age_valid) AS age_invalid,
       count(*) FILTER (is_ssn_valid) AS ssn_valid, count(*) FILTER (NOT is_ssn_valid) AS ssn_invalid,
       8 * count(*) - count(customer_id) - count(full_name) - count(age) - count(ssn) - count(occupation)
           - count(snapshot_date) - count(is_age_valid) - count(is_ssn_valid) AS null_cells
FROM attribute_validity_flags
