-- The records of the exports without colliding names, each with its cells by name.
SELECT file_id, record_no, row_number() OVER (ORDER BY file_id, record_no) AS line_no,
       map_from_entries(list((column_name, cell))) AS cells
FROM {{scan_csv_text}} JOIN {{normalize_headers}} USING (file_id, column_no)
WHERE file_id IN (SELECT file_id FROM {{export_names}} WHERE NOT collides)
GROUP BY file_id, record_no
