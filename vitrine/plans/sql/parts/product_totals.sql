SELECT id_produto, max(nome_produto) AS nome_produto, sum(qtd_produto)::DECIMAL(28, 4) AS total_vendido
FROM order_facts
GROUP BY id_produto
