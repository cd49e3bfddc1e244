-- The objects on the last good page of each request of the full extract, numbered in order.
WITH api_pages AS (FROM extract_pages),
counting AS (SELECT max(page_id) AS page_id FROM {{page_contents}} WHERE good GROUP BY endpoint, page_offset)
SELECT endpoint, 0 AS retry_round, row_number() OVER (ORDER BY page_offset, record_pos, endpoint) AS seq, record AS doc
FROM {{page_records}} SEMI JOIN counting USING (page_id)
WHERE json_type(record) = 'OBJECT'
