WITH failed AS (
    SELECT endpoint AS request, fetched_at, http_status, false AS readable FROM {{page_contents}} WHERE NOT good
    UNION ALL
    SELECT 'retry', fetched_at, http_status, json_valid(body) AND regexp_matches(body, '^\s*[\[{]')
    FROM order_retries ANTI JOIN {{recovered_documents}} USING (seq)
)
SELECT request, date_trunc('month', fetched_at)::DATE AS ds, http_status,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN readable THEN 'no_order_number' ELSE 'corrupt_body' END AS reason,
       count(*) AS failures
FROM failed
GROUP BY ALL
