WITH items AS (SELECT data_criacao, unnest(itens, recursive := true) FROM {{latest_documents}})
SELECT date_trunc('month', data_criacao)::DATE AS ds, first_word(nome) AS categoria,
       count(*) AS item_count, count(*) FILTER (preco_venda < preco_cheio) AS reduced_count,
       sum(preco_cheio::DECIMAL(20, 2) * quantidade) AS list_value,
       sum(preco_venda::DECIMAL(20, 2) * quantidade) AS sold_value,
       (list_value - sold_value) / list_value AS markdown
FROM items
WHERE preco_venda IS NOT NULL AND preco_cheio > 0 AND quantidade > 0
GROUP BY ds, categoria
