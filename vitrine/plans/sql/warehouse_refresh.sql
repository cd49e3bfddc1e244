WITH documents AS {{collected_documents}}
SELECT 'clientes' AS table_name, count(*) AS row_count, count(DISTINCT id_cliente) AS distinct_ids,
       count(cep_cliente) AS filled_count, NULL::DECIMAL(28, 2) AS amount_total
FROM {{customers_of_documents}}
UNION ALL
SELECT 'produtos', count(*), count(DISTINCT id_produto), count(categoria), sum(preco_cheio)::DECIMAL(28, 2)
FROM {{dim_products}}
UNION ALL
SELECT 'itens_pedidos', count(*), count(DISTINCT id_pedido), count(forma_pagamento),
       sum(preco_produto)::DECIMAL(28, 2)
FROM {{sales_of_documents}}
