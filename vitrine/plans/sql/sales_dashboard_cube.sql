SELECT grouping(ds, categoria, situacao_pedido)::INT AS rolled_up, ds, categoria, situacao_pedido,
       count(*) AS row_count, count(DISTINCT id_pedido) AS order_count,
       sum(qtd_produto)::DECIMAL(28, 4) AS units, sum(revenue) AS item_revenue
FROM {{sales}}
GROUP BY CUBE (ds, categoria, situacao_pedido)
HAVING row_count > 0
