WITH fetchable AS (SELECT numero FROM {{summaries}} WHERE resource_uri <> '')
SELECT 0 AS retry_round, seq, numero, data_criacao, valor_envio, valor_subtotal, valor_total,
       struct_pack(id := cliente.id) AS cliente, situacao,
       [struct_pack(nome := i.nome, preco_venda := i.preco_venda, produto := i.produto, quantidade := i.quantidade)
        FOR i IN itens] AS itens,
       pagamentos,
       struct_pack(cpf := endereco_entrega.cpf, cep := endereco_entrega.cep,
                   cidade := endereco_entrega.cidade, estado := endereco_entrega.estado) AS endereco_entrega
FROM order_docs SEMI JOIN fetchable USING (numero)
UNION ALL
SELECT *
FROM {{recovered_documents}} SEMI JOIN fetchable USING (numero) ANTI JOIN order_docs USING (numero)
WHERE retry_round BETWEEN 1 AND 5
QUALIFY retry_round = min(retry_round) OVER (PARTITION BY numero)
