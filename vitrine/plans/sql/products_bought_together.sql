WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY id_produto) AS orders
    FROM (SELECT DISTINCT id_pedido, id_produto FROM order_facts)
    WHERE id_pedido IS NOT NULL AND id_produto IS NOT NULL
)
SELECT a.id_produto AS product_a, b.id_produto AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT id_pedido) FROM bought) / (a.orders * b.orders) AS lift
FROM bought a JOIN bought b ON a.id_pedido = b.id_pedido AND a.id_produto < b.id_produto
GROUP BY a.id_produto, b.id_produto, a.orders, b.orders
HAVING pair_orders >= 2
