WITH stored AS (
    SELECT * EXCLUDE (seq) FROM shop_customers WHERE id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
changes AS (
    SELECT TRY_CAST(regexp_extract(record ->> '$.id', '^[+-]?[0-9]+$') AS BIGINT) AS id,
           record ->> '$.nome' AS nome, record ->> '$.cpf' AS cpf,
           record ->> '$.sexo' AS sexo, record ->> '$.email' AS email,
           TRY_CAST(record ->> '$.data_nascimento' AS DATE) AS data_nascimento,
           TRY_CAST(regexp_replace(record ->> '$.data_criacao', '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
               AS data_criacao
    FROM {{page_records}}
    WHERE endpoint = 'cliente' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_pos DESC) = 1
)
SELECT c.*,
       CASE WHEN s.id IS NULL THEN 'inserted' WHEN to_json(c) = to_json(s) THEN 'unchanged' ELSE 'updated' END
           AS outcome
FROM changes c LEFT JOIN stored s ON s.id = c.id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (id)
