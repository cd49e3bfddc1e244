WITH sold AS (
    SELECT id_produto, max(data_pedido)::DATE AS last_sale FROM order_facts WHERE qtd_produto > 0 GROUP BY ALL
)
SELECT id_produto, nome_produto, categoria, preco_cheio, last_sale,
       ((SELECT max(last_sale) FROM sold) - last_sale)::INT AS idle_days
FROM {{products_by_id}} LEFT JOIN sold USING (id_produto)
WHERE removido IS NOT TRUE AND (last_sale IS NULL OR (SELECT max(last_sale) FROM sold) - last_sale >= 180)
