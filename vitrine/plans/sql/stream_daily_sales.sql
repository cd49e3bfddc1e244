SELECT data_pedido::DATE AS dia, count(*) FILTER (NOT late) AS row_count,
       count(DISTINCT id_pedido) FILTER (NOT late) AS order_count,
       coalesce(sum(revenue) FILTER (NOT late), 0)::DECIMAL(38, 6) AS item_revenue,
       count(*) FILTER (late) AS late_rows
FROM (SELECT *, inserted_at > data_pedido + INTERVAL 168 HOUR AS late FROM {{sales}})
WHERE data_pedido IS NOT NULL
GROUP BY dia
