WITH shop_products AS (
    SELECT seq, TRY_CAST(regexp_extract(doc ->> '$.id', '^[+-]?[0-9]+$') AS BIGINT) AS id,
           doc ->> '$.nome' AS nome, doc ->> '$.tipo' AS tipo, doc ->> '$.sku' AS sku,
           CASE doc ->> '$.removido' WHEN 'true' THEN true WHEN 'false' THEN false END AS removido,
           doc ->> '$.resource_uri' AS resource_uri
    FROM {{extract_records}} WHERE endpoint = 'produto'
),
shop_prices AS (
    SELECT seq, doc ->> '$.produto' AS produto, TRY_CAST(doc ->> '$.cheio' AS DECIMAL(18, 2)) AS cheio,
           TRY_CAST(doc ->> '$.promocional' AS DECIMAL(18, 2)) AS promocional
    FROM {{extract_records}} WHERE endpoint = 'produto_preco'
)
SELECT * FROM {{dim_products}}
