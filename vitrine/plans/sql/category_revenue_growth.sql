WITH series AS {{category_series}},
months AS (
    SELECT categoria, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds
    FROM series
    GROUP BY categoria
),
gapless AS (
    SELECT m.*, coalesce(y, 0)::DECIMAL(38, 6) AS item_revenue
    FROM months m LEFT JOIN series s ON s.categoria IS NOT DISTINCT FROM m.categoria AND s.ds = m.ds
)
SELECT *,
       (item_revenue - lag(item_revenue, 1) OVER w) / nullif(lag(item_revenue, 1) OVER w, 0) AS month_growth,
       (item_revenue - lag(item_revenue, 12) OVER w) / nullif(lag(item_revenue, 12) OVER w, 0) AS year_growth,
       sum(item_revenue) OVER (w ROWS 11 PRECEDING) AS trailing_revenue
FROM gapless
WINDOW w AS (PARTITION BY categoria ORDER BY ds)
