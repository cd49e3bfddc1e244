SELECT CASE grouping(estado, cidade) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain,
       estado, cidade, count(*) AS order_count, count(DISTINCT id_cliente) AS buyer_count,
       sum(valor_total)::DECIMAL(28, 2) AS valor_total, sum(frete_total)::DECIMAL(28, 2) AS frete_total,
       sum(frete_total) / nullif(sum(valor_total), 0) AS freight_ratio
FROM {{fact_marketplace_orders}}
GROUP BY ROLLUP (estado, cidade)
HAVING order_count > 0
