SELECT 'cliente' AS entity, id_cliente AS orphan_id, if(id_cliente IS NULL, 'null_id', 'unknown') AS reason,
       count(*) AS row_count, max(data_pedido) AS last_order
FROM order_facts ANTI JOIN {{dim_customers}} USING (id_cliente)
GROUP BY id_cliente
UNION ALL
SELECT 'produto', id_produto,
       CASE WHEN id_produto IS NULL THEN 'null_id'
            WHEN id_produto IN (SELECT id FROM shop_products) THEN 'dropped' ELSE 'unknown' END,
       count(*), max(data_pedido)
FROM order_facts ANTI JOIN {{dim_products}} USING (id_produto)
GROUP BY id_produto
