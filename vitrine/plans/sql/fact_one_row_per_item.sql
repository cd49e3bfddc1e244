SELECT data_criacao AS data_pedido, id_pedido, cliente.id AS id_cliente, id_produto, nome_produto,
       preco_venda AS preco_produto, quantidade AS qtd_produto, valor_envio AS valor_envio_pedido,
       valor_subtotal AS valor_subtotal_pedido, valor_total AS valor_total_pedido,
       situacao.nome AS situacao_pedido, pagamentos[1].forma_pagamento.nome AS forma_pagamento,
       item_pos, coalesce(len(pagamentos), 0)::INT AS payment_count
FROM {{latest_documents}} JOIN {{order_items}} USING (seq)
