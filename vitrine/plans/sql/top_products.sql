SELECT (row_number() OVER (ORDER BY total_vendido DESC NULLS FIRST, id_produto NULLS FIRST))::INT AS place, *
FROM {{product_totals}}
QUALIFY place <= 5
