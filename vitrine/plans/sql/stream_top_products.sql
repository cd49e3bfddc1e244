SELECT categoria,
       (row_number() OVER (PARTITION BY categoria ORDER BY total_vendido DESC, id_produto))::INT AS place,
       id_produto, total_vendido
FROM {{product_totals}} LEFT JOIN {{products_by_id}} USING (id_produto)
WHERE id_produto IS NOT NULL AND total_vendido IS NOT NULL
QUALIFY place <= 5
