WITH staged AS (
    SELECT 'clientes' AS table_name, to_json(t) AS content FROM {{dim_customers}} t
    UNION ALL
    SELECT 'produtos', to_json(t) FROM {{dim_products}} t
    UNION ALL
    SELECT 'itens_pedidos', to_json(t) FROM {{fact_order_items}} t
)
SELECT table_name,
       CASE WHEN table_name = 'itens_pedidos' THEN (SELECT count(*) FROM order_facts) END AS rows_before,
       count(*) AS rows_after,
       array_to_string(json_keys(any_value(content)), ',') AS column_names
FROM staged
GROUP BY table_name
