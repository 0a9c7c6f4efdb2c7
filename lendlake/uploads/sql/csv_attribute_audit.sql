-- uses: upload_headers, blank_texts
WITH lines AS (
    SELECT file_id, header, NOT is_header AND fields IS NOT NULL AS audited, fields IS NULL AS broken,
           [IF(list_contains(texts, cell), NULL, cell) FOR cell IN fields[1:len(header)]] AS cells
    FROM upload_lines JOIN upload_headers USING (file_id), (SELECT list(text) AS texts FROM blank_texts)
    WHERE feed = 'attributes'
),
named AS (
    SELECT *, cells[list_position(header, 'age')] AS age_text, cells[list_position(header, 'ssn')] AS ssn,
           cells[list_position(header, 'snapshot_date')] AS date_text,
           list_contains(header, 'age') AS has_age, list_contains(header, 'ssn') AS has_ssn
    FROM lines
),
judged AS (
    SELECT *, read_number(split_part(age_text, '_', 1)) AS age, read_date(date_text) AS dated,
           regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}') AS ssn_ok
    FROM named
)
SELECT file_id, count(*) FILTER (audited) AS row_count, count(*) FILTER (broken) AS broken_lines,
       CAST(len(header) AS INTEGER) AS column_count,
       IF(has_age, count(*) FILTER (audited AND age BETWEEN 18 AND 99), NULL) AS age_valid,
       IF(has_age, count(*) FILTER (audited AND NOT coalesce(age BETWEEN 18 AND 99, false)), NULL) AS age_invalid,
       IF(has_ssn, count(*) FILTER (audited AND ssn_ok), NULL) AS ssn_valid,
       IF(has_ssn, count(*) FILTER (audited AND NOT ssn_ok), NULL) AS ssn_invalid,
       CAST(sum(IF(audited, len(header) - list_count(cells) + IF(age_text IS NOT NULL AND age IS NULL, 1, 0)
                   + IF(date_text IS NOT NULL AND dated IS NULL, 1, 0) + IF(has_ssn AND ssn IS NULL, 1, 0),
                   0)) AS BIGINT) AS null_cells
FROM judged
GROUP BY file_id, header, has_age, has_ssn
