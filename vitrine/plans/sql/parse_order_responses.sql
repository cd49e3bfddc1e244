SELECT seq, retry_round, numero, data_criacao, cliente.id AS id_cliente, endereco_entrega.cidade, valor_total,
       coalesce(len(itens), 0)::INT AS item_count,
       coalesce(len(pagamentos), 0)::INT AS payment_count,
       list_sum([item.quantidade FOR item IN itens])::DECIMAL(28, 4) AS units
FROM {{recovered_documents}}
