-- uses: upload_records
SELECT file_id, line_no, cell['customer_id'] AS customer_id, cell['full_name'] AS full_name,
       cell['age'] AS age, cell['ssn'] AS ssn, cell['occupation'] AS occupation,
       cell['snapshot_date'] AS snapshot_date
FROM upload_records
WHERE feed = 'attributes'
