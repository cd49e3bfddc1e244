WITH by_row AS (SELECT ds, sum(valor_subtotal_pedido)::DECIMAL(28, 2) AS total FROM {{sales}} GROUP BY ds),
by_order AS (SELECT ds, sum(subtotal)::DECIMAL(28, 2) AS total FROM {{shop_orders}} GROUP BY ds)
SELECT year(r.ds)::INT AS ano, month(r.ds)::INT AS mes, r.ds, r.total AS receita_liquida,
       r.total::DOUBLE / 10 AS y, o.total AS receita_pedidos
FROM by_row r LEFT JOIN by_order o ON o.ds IS NOT DISTINCT FROM r.ds
ORDER BY r.ds NULLS LAST
