WITH totals AS {{product_totals}}
SELECT *, row_number() OVER w AS place,
       (sum(total_vendido) OVER w)::DOUBLE / (sum(total_vendido) OVER ())::DOUBLE AS cumulative_share
FROM totals
WHERE total_vendido > 0
WINDOW w AS (ORDER BY total_vendido DESC, id_produto NULLS FIRST)
UNION ALL
SELECT *, NULL, NULL FROM totals WHERE total_vendido IS NULL OR total_vendido <= 0
