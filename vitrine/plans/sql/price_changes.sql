WITH earlier AS (FROM shop_prices QUALIFY seq = min(seq) OVER (PARTITION BY produto)),
later AS (
    SELECT record ->> '$.produto' AS produto,
           TRY_CAST(record ->> '$.cheio' AS DECIMAL(18, 2)) AS cheio,
           TRY_CAST(record ->> '$.promocional' AS DECIMAL(18, 2)) AS promocional
    FROM {{page_records}}
    WHERE endpoint = 'produto_preco' AND produto IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY produto ORDER BY page_id DESC, record_pos DESC) = 1
)
SELECT produto, if(e.seq IS NULL, 'new', 'changed') AS outcome,
       e.cheio AS old_cheio, l.cheio AS new_cheio,
       e.promocional AS old_promocional, l.promocional AS new_promocional
FROM later l LEFT JOIN earlier e USING (produto)
WHERE e.seq IS NULL OR e.cheio IS DISTINCT FROM l.cheio OR e.promocional IS DISTINCT FROM l.promocional
