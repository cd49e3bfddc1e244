SELECT file_id, feed, list(column_name) AS names, coalesce(bool_or(collides), false) AS collides
FROM competitor_files LEFT JOIN {{normalize_headers}} USING (file_id)
GROUP BY ALL
