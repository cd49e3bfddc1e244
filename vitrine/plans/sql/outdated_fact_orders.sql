SELECT id_pedido, situacao_pedido AS stored_status, valor_total_pedido AS stored_total, count(*) AS row_count,
       situacao.nome AS fetched_status, valor_total AS fetched_total
FROM order_facts JOIN {{latest_documents}} ON id_pedido = numero
WHERE situacao_pedido IS DISTINCT FROM situacao.nome OR valor_total_pedido IS DISTINCT FROM valor_total
GROUP BY ALL
