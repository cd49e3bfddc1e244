SELECT id_pedido, date_trunc('month', min(data_pedido))::DATE AS ds, min(id_cliente) AS id_cliente,
       max(valor_subtotal_pedido) AS subtotal, max(valor_envio_pedido) AS freight
FROM order_facts
WHERE id_pedido IS NOT NULL
GROUP BY id_pedido
