WITH reloaded AS (
    SELECT 'clientes' AS table_name, to_json(t) AS content FROM {{reloaded_customers}} t
    UNION ALL
    SELECT 'produtos', to_json(t) FROM {{reloaded_products}} t
    UNION ALL
    SELECT 'itens_pedidos', to_json(t) FROM (WITH documents AS {{extract_documents}} FROM {{sales_of_documents}}) t
),
cells AS (
    SELECT table_name, column_name, content ->> column_name AS cell, json_type(content -> column_name) AS kind
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM reloaded)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       sum(CASE WHEN column_name LIKE 'data%' THEN NULL
                WHEN kind = 'VARCHAR' THEN length(cell)
                WHEN kind = 'BOOLEAN' THEN (cell = 'true')::INT
                ELSE cell::DECIMAL(38, 4) END) AS value_total
FROM cells
GROUP BY ALL
