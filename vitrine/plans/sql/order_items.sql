SELECT seq, (place - 1)::INT AS item_pos, numero AS id_pedido, item.nome AS nome_produto,
       item.preco_cheio, item.preco_promocional, item.preco_subtotal, item.preco_venda, item.quantidade,
       TRY_CAST(regexp_extract(item.produto, '/produto/([0-9]+)', 1) AS BIGINT) AS id_produto,
       TRY_CAST(regexp_extract(item.produto_pai, '/produto/([0-9]+)', 1) AS BIGINT) AS id_produto_pai
FROM (SELECT seq, numero, generate_subscripts(itens, 1) AS place, unnest(itens) AS item FROM order_docs)
