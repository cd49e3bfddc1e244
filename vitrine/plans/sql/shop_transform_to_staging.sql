WITH staged AS (
    SELECT 'clientes' AS table_name, to_json(t) AS content FROM {{dim_customers}} t
    UNION ALL
    SELECT 'produtos', to_json(t) FROM {{dim_products}} t
    UNION ALL
    SELECT 'itens_pedidos', to_json(t) FROM {{fact_order_items}} t
),
cells AS (
    SELECT table_name, content, unnest(json_keys(content)) AS column_name,
           generate_subscripts(json_keys(content), 1)::INT AS column_no
    FROM staged
)
SELECT table_name, column_name, column_no, count(*) AS row_count,
       count(*) - count(content ->> column_name) AS null_count,
       count(DISTINCT content ->> column_name) AS distinct_count
FROM cells
GROUP BY ALL
