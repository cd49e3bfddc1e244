-- DuckDB cannot decompose compatibility characters, so this covers accents, ordinals and the no-break space.
WITH headers AS (
    SELECT file_id, column_no, cell AS raw_name,
           regexp_replace(strip_accents(translate(cell, chr(160) || 'ºª', ' oa')), '[^\x00-\x7F]', '', 'g') AS ascii,
           regexp_replace(lower(regexp_replace(ascii, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS joined,
           regexp_replace(joined, '[^a-z0-9_]', '', 'g') AS column_name
    FROM {{csv_cells}}
    WHERE record_no = 0
)
SELECT file_id, column_no, raw_name, column_name, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM headers
