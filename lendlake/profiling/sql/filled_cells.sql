-- uses: raw_cells, blank_texts
SELECT feed, column_name, value, read_number(value) AS number
FROM raw_cells
WHERE value NOT IN (SELECT text FROM blank_texts)
