WITH products AS (SELECT s.*, p.id, p.nome FROM {{parse_sku}} s JOIN shop_products p USING (seq)),
keyed AS (
    SELECT 'sku' AS kind, sku AS conflict_key, json_array(id) AS content, seq FROM products
    UNION ALL
    SELECT 'base_name', sku_base, json_array(nome), seq FROM products WHERE is_base
    UNION ALL
    SELECT 'price', produto, json_array(cheio, promocional), seq FROM shop_prices WHERE produto IS NOT NULL
)
SELECT kind, conflict_key, count(DISTINCT content) AS value_count, count(*) AS row_count, min(seq) AS first_seq
FROM keyed
GROUP BY ALL
HAVING value_count > 1
