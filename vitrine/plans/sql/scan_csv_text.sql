WITH cells AS {{csv_cells}}
SELECT file_id, record_no, column_no, unless_missing(cell) AS cell
FROM (SELECT DISTINCT file_id, record_no FROM cells WHERE record_no > 0)
JOIN (SELECT file_id, column_no FROM cells WHERE record_no = 0) USING (file_id)
LEFT JOIN cells USING (file_id, record_no, column_no)
