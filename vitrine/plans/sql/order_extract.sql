SELECT retry_round, seq, numero, data_criacao, cliente.id AS id_cliente, valor_total,
       coalesce(len(itens), 0)::INT AS item_count
FROM {{collected_documents}}
