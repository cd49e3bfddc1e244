-- The fact with each row's month, category and item revenue.
SELECT *, date_trunc('month', data_pedido)::DATE AS ds, first_word(nome_produto) AS categoria,
       preco_produto::DECIMAL(20, 2) * qtd_produto AS revenue
FROM order_facts
