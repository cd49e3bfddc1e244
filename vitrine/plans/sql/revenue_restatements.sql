WITH loads AS (
    SELECT ds, date_trunc('month', inserted_at)::DATE AS load_month, count(*) AS added_rows,
           sum(coalesce(valor_subtotal_pedido, 0))::DECIMAL(28, 2) AS added_revenue
    FROM {{sales}}
    WHERE ds IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(added_revenue) OVER w)::DECIMAL(28, 2) AS receita_liquida,
       load_month > min(load_month) OVER w AS restated
FROM loads
WINDOW w AS (PARTITION BY ds ORDER BY load_month)
