-- uses: upload_headers
-- Each unbroken data line, as a map from the header's names to its non-empty fields.
SELECT file_id, feed, line_no,
       map_from_entries([(name, nullif(fields[list_position(header, name)], ''))
                         FOR name IN list_distinct(header)]) AS cell
FROM upload_lines JOIN upload_headers USING (file_id)
WHERE NOT is_header AND fields IS NOT NULL
