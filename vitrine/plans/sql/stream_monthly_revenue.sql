SELECT year(data_pedido)::INT AS ano, month(data_pedido)::INT AS mes, count(*) AS row_count,
       sum(valor_subtotal_pedido)::DECIMAL(28, 2) AS receita_liquida, max(inserted_at) AS last_insert
FROM order_facts
GROUP BY ALL
