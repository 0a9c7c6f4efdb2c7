-- uses: loan_records
SELECT * EXCLUDE (record_id, received_at) FROM loan_records WHERE record_id IS NULL
