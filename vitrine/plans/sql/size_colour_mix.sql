SELECT categoria, numero_tamanho, cor_estampa, sum(qtd_produto)::DECIMAL(28, 4) AS units,
       count(DISTINCT id_produto) AS product_count,
       units::DOUBLE / nullif(sum(units) OVER (PARTITION BY categoria), 0)::DOUBLE AS category_share
FROM order_facts JOIN {{products_by_id}} USING (id_produto)
WHERE qtd_produto IS NOT NULL
GROUP BY categoria, numero_tamanho, cor_estampa
