SELECT page_id, fetched_at, endpoint, page_offset,
       (generate_subscripts(records, 1) - 1)::INT AS record_pos,
       unnest(records) AS record
FROM {{page_contents}}
