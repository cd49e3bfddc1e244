-- Every cell of every export, unquoted. The header is record 0.
WITH files AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM competitor_files
),
records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no,
           regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1) AS cells
    FROM files
)
SELECT file_id, record_no, column_no, if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) AS cell
FROM (SELECT *, generate_subscripts(cells, 1)::INT AS column_no, unnest(cells) AS cell FROM records)
