WITH split AS (
    SELECT seq, coalesce(sku, '') AS code, string_split(code, '-') AS tokens,
           [i FOR i IN range(2, len(tokens) + 1)
            IF lower(tokens[i]) IN ('pp', 'p', 'm', 'g', 'gg', 'xg', 'un', 'u', '36', '38', '40', '42', '44', '46')
           ][1] AS size_at
    FROM shop_products
)
SELECT seq, code AS sku, tokens[1] AS sku_base,
       CASE WHEN size_at > 2 THEN array_to_string(tokens[2:size_at - 1], '-') END AS cor_estampa,
       lower(tokens[size_at]) AS numero_tamanho,
       size_at IS NULL AS is_base
FROM split
