WITH documents AS {{extract_documents}},
shop_customers AS (
    SELECT TRY_CAST(regexp_extract(doc ->> '$.id', '^[+-]?[0-9]+$') AS BIGINT) AS id,
           doc ->> '$.nome' AS nome, doc ->> '$.cpf' AS cpf, doc ->> '$.sexo' AS sexo, doc ->> '$.email' AS email,
           TRY_CAST(doc ->> '$.data_nascimento' AS DATE) AS data_nascimento,
           TRY_CAST(regexp_replace(doc ->> '$.data_criacao', '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
               AS data_criacao
    FROM {{extract_records}} WHERE endpoint = 'cliente'
)
SELECT * FROM {{customers_of_documents}}
