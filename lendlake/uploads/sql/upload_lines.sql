-- Every line of every upload that is not empty; fields is null on a broken line.
WITH cut AS (
    SELECT file_id, feed, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM feed_files
),
numbered AS (
    SELECT file_id, feed, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM cut
)
SELECT file_id, feed, line_no,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM numbered
WHERE line <> ''
