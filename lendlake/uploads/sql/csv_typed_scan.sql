-- uses: upload_lines
WITH header AS (
    SELECT file_id, CAST(generate_subscripts(fields, 1) AS INTEGER) AS position,
           nullif(unnest(fields), '') AS column_name
    FROM upload_lines
    WHERE is_header
),
cell AS (
    SELECT h.*, l.line_no, nullif(l.fields[position], '') AS value
    FROM header h
    LEFT JOIN upload_lines l ON l.file_id = h.file_id AND NOT l.is_header AND l.fields IS NOT NULL
),
reading AS (
    SELECT *, read_number(value) AS number,
           IF(regexp_full_match(value, '[+-]?[0-9]+'), try_cast(value AS BIGINT), NULL) AS whole,
           IF(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2})?'),
              read_date(value), NULL) AS day
    FROM cell
),
typed AS (
    SELECT file_id, position, column_name,
           CASE count(value)
               WHEN 0 THEN 'string'
               WHEN count(try_cast(whole AS INTEGER)) THEN 'int'
               WHEN count(whole) THEN 'bigint'
               WHEN count(number) THEN 'double'
               WHEN count(day) THEN IF(max(length(value)) = 10, 'date', 'timestamp')
               WHEN count(*) FILTER (regexp_full_match(value, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'))
                   THEN 'boolean'
               ELSE 'string' END AS inferred_type,
           count(line_no) AS row_count, count(line_no) - count(value) AS null_cells,
           IF(count(number) = count(value), min(number), NULL) AS min_number,
           IF(count(number) = count(value), max(number), NULL) AS max_number,
           IF(count(day) = count(value), min(day), NULL) AS first_date,
           IF(count(day) = count(value), max(day), NULL) AS last_date
    FROM reading
    GROUP BY file_id, position, column_name
)
SELECT * FROM typed
