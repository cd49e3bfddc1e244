WITH orders AS (SELECT *, count(*) OVER (PARTITION BY ds) AS month_orders FROM {{shop_orders}} WHERE ds IS NOT NULL),
methods AS (
    SELECT *, count(*) OVER (PARTITION BY id_pedido) AS method_count
    FROM (SELECT DISTINCT id_pedido, forma_pagamento FROM order_facts)
)
SELECT ds, forma_pagamento, count(*) AS order_count, count(*) FILTER (method_count > 1) AS combined_count,
       count(*) / max(month_orders) AS order_share
FROM orders JOIN methods USING (id_pedido)
GROUP BY ALL
