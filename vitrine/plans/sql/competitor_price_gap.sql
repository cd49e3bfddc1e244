WITH listings AS (FROM {{competitor_category_prices}} WHERE categoria IS NOT NULL),
shop AS (
    SELECT lower(categoria) AS categoria, count(*) AS prices,
           median(coalesce(preco_promocional, preco_cheio)::DECIMAL(20, 3)) AS middle
    FROM {{dim_products}}
    WHERE categoria IS NOT NULL AND coalesce(preco_promocional, preco_cheio) > 0
    GROUP BY 1
),
competitor AS (SELECT categoria, count(*) AS prices, median(price::DECIMAL(20, 3)) AS middle FROM listings GROUP BY 1)
SELECT categoria, coalesce(s.prices, 0) AS shop_count, coalesce(c.prices, 0) AS competitor_count,
       s.middle::DOUBLE AS shop_median, c.middle::DOUBLE AS competitor_median, s.middle / c.middle AS price_ratio,
       CASE WHEN s.middle IS NOT NULL
            THEN (SELECT count(*) FROM listings l WHERE l.categoria = s.categoria AND l.price < s.middle) END
           AS cheaper_listings
FROM shop s FULL JOIN competitor c USING (categoria)
