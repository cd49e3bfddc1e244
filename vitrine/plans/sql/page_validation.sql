SELECT endpoint, page_offset,
       count(*) AS attempts,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT good) AS corrupt_bodies,
       (arg_max(len(records), page_id) FILTER (good))::INT AS record_count,
       CASE WHEN record_count IS NULL THEN 'lost' WHEN record_count = 0 THEN 'empty'
            WHEN record_count < 20 THEN 'short' ELSE 'full' END AS verdict
FROM {{page_contents}}
GROUP BY endpoint, page_offset
