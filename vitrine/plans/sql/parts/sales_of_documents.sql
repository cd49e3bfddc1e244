-- The sales fact of the relation named documents.
WITH items AS (SELECT numero, unnest(itens) AS item FROM documents),
payments AS (SELECT numero, unnest(pagamentos) AS payment FROM documents)
SELECT d.data_criacao AS data_pedido, i.numero AS id_pedido, d.cliente.id AS id_cliente,
       TRY_CAST(regexp_extract(item.produto, '/produto/([0-9]+)', 1) AS BIGINT) AS id_produto,
       item.nome AS nome_produto, item.preco_venda AS preco_produto, item.quantidade AS qtd_produto,
       d.valor_envio AS valor_envio_pedido, d.valor_subtotal AS valor_subtotal_pedido,
       d.valor_total AS valor_total_pedido, d.situacao.nome AS situacao_pedido,
       payment.forma_pagamento.nome AS forma_pagamento
FROM items i
LEFT JOIN documents d ON d.numero = i.numero
LEFT JOIN payments p ON p.numero = i.numero
