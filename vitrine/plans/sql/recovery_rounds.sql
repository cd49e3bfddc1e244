WITH listed AS (SELECT DISTINCT numero FROM {{summaries}} WHERE numero IS NOT NULL),
found AS {{found_orders}},
passes AS (
    SELECT r::INT AS retry_round,
           (SELECT count(*) FROM listed l
            WHERE NOT EXISTS (FROM found f WHERE f.numero = l.numero AND f.retry_round < r)) AS missing_before,
           (SELECT count(*) FROM listed l
            WHERE NOT EXISTS (FROM found f WHERE f.numero = l.numero AND f.retry_round <= r)) AS missing_after
    FROM range(6) numbers(r)
)
SELECT retry_round, missing_before, missing_before - missing_after AS found_orders, missing_after
FROM passes
WHERE retry_round = 0 OR missing_before > 0
