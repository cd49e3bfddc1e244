WITH shop AS (
    SELECT ds, count(*) AS orders, avg(subtotal) AS mean FROM {{shop_orders}} WHERE ds IS NOT NULL GROUP BY ds
),
market AS (
    SELECT date_trunc('month', data_pedido)::DATE AS ds, count(*) AS orders, avg(valor_total) AS mean
    FROM {{fact_marketplace_orders}}
    WHERE data_pedido IS NOT NULL
    GROUP BY ds
)
SELECT ds, coalesce(shop.orders, 0) AS shop_orders, coalesce(market.orders, 0) AS market_orders,
       shop.mean AS shop_mean, market.mean AS market_mean, shop.mean / nullif(market.mean, 0) AS mean_ratio
FROM shop FULL JOIN market USING (ds)
