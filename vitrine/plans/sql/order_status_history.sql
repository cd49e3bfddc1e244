WITH fetches AS (
    SELECT numero, seq, fetched_at, situacao.nome AS status,
           row_number() OVER w = 1 OR situacao.nome IS DISTINCT FROM lag(situacao.nome) OVER w AS begins
    FROM order_docs
    WHERE numero IS NOT NULL
    WINDOW w AS (PARTITION BY numero ORDER BY seq)
),
versions AS (
    SELECT numero, version_no, status, arg_min(fetched_at, seq) AS valid_from, count(*) AS doc_count
    FROM (SELECT *, (sum(begins::INT) OVER (PARTITION BY numero ORDER BY seq))::INT AS version_no FROM fetches)
    GROUP BY ALL
)
SELECT numero, version_no, status AS situacao, valid_from,
       lead(valid_from) OVER (PARTITION BY numero ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, doc_count
FROM versions
