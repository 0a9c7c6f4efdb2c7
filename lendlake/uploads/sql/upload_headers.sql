-- uses: upload_lines
-- The lower-case header of each file that has an unbroken one.
SELECT file_id,
       [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN fields] AS header
FROM upload_lines
WHERE is_header AND fields IS NOT NULL
