SELECT id_pedido AS pedido_id, id_cliente AS cliente_id, count(*) AS entry_count,
       min(inserted_at) AS first_insert, max(inserted_at) AS last_insert,
       count(DISTINCT inserted_at) AS insert_count, insert_count > 1 AS reinserted,
       (first_insert::DATE - min(data_pedido)::DATE)::INT AS delay_days
FROM order_facts
GROUP BY id_pedido, id_cliente
