SELECT year(data_pedido)::INT AS ano, situacao_pedido, count(*) AS row_count,
       count(DISTINCT id_pedido) AS order_count, sum(valor_subtotal_pedido)::DOUBLE / 10 AS receita
FROM order_facts
GROUP BY ALL
