-- uses: upload_records
WITH named AS (
    SELECT file_id, line_no, cell['customer_id'] AS customer_id,
           read_date(cell['snapshot_date']) AS snapshot_date,
           cell['fe_1'] AS fe_1, cell['fe_2'] AS fe_2, cell['fe_3'] AS fe_3, cell['fe_4'] AS fe_4,
           cell['fe_5'] AS fe_5, cell['fe_6'] AS fe_6, cell['fe_7'] AS fe_7, cell['fe_8'] AS fe_8,
           cell['fe_9'] AS fe_9, cell['fe_10'] AS fe_10, cell['fe_11'] AS fe_11, cell['fe_12'] AS fe_12,
           cell['fe_13'] AS fe_13, cell['fe_14'] AS fe_14, cell['fe_15'] AS fe_15, cell['fe_16'] AS fe_16,
           cell['fe_17'] AS fe_17, cell['fe_18'] AS fe_18, cell['fe_19'] AS fe_19, cell['fe_20'] AS fe_20,
           cell['fe_21'] AS untyped,
           len([n FOR n IN range(1, 21) IF NOT map_contains(cell, 'fe_' || n)]) AS absent_features
    FROM upload_records
    WHERE feed = 'clickstream'
)
SELECT file_id, line_no, repair_id(customer_id) AS customer_id, snapshot_date,
       read_integer(COLUMNS('^fe_')), untyped AS fe_21,
       CAST(absent_features AS INTEGER) AS absent_features
FROM named
WHERE is_reported(snapshot_date)
