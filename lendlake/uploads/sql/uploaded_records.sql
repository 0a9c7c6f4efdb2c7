-- uses: upload_records
-- The unbroken data lines of all uploads, a file that was sent again only once.
SELECT feed, cell FROM upload_records
WHERE file_id IN (SELECT min(file_id) FROM feed_files GROUP BY feed, file_name, content)
