-- Every page with whether it is good and, if so, its records as a list of JSON values.
SELECT *,
       payload IS NOT NULL AS good,
       CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]')
            WHEN json_array_length(payload, '$.objects') > 0 THEN json_extract(payload, '$.objects[*]')
            ELSE json_extract(payload, '$.results[*]') END AS records
FROM (SELECT *,
             CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*[\[{]')
                  THEN body::JSON END AS payload
      FROM api_pages)
