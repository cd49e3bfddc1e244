WITH states AS (SELECT id_cliente, min(estado_cliente) AS estado FROM {{dim_customers}} GROUP BY id_cliente)
SELECT year(ds)::INT AS ano, estado, count(*) AS order_count, count(DISTINCT id_cliente) AS buyer_count,
       sum(subtotal)::DECIMAL(28, 2) AS receita, sum(freight)::DECIMAL(28, 2) AS frete
FROM {{shop_orders}} LEFT JOIN states USING (id_cliente)
GROUP BY ALL
