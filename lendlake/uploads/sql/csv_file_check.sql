-- uses: upload_headers, feed_columns
WITH schemas AS (SELECT feed, list(column_name) AS expected FROM feed_columns GROUP BY feed),
counts AS (
    SELECT file_id, header,
           count(*) FILTER (NOT is_header) AS data_lines,
           count(*) FILTER (fields IS NULL) AS broken_lines,
           count(*) FILTER (len(fields) < len(header)) AS short_lines,
           count(*) FILTER (len(fields) > len(header)) AS long_lines
    FROM upload_lines JOIN upload_headers USING (file_id)
    GROUP BY ALL
)
SELECT file_id, feed, header IS NOT NULL AS readable,
       CAST(COLUMNS('.*_lines') AS INTEGER),
       CASE WHEN header IS NOT NULL THEN
           CAST(len([name FOR name IN coalesce(expected, []) IF NOT list_contains(header, name)]) AS INTEGER)
       END AS missing_columns,
       CAST(len([name FOR name IN header IF NOT list_contains(coalesce(expected, []), name)]) AS INTEGER)
           AS unknown_columns,
       nullif(min(file_id) OVER (PARTITION BY feed, file_name, content), file_id) AS resend_of
FROM feed_files
LEFT JOIN counts USING (file_id)
LEFT JOIN schemas USING (feed)
