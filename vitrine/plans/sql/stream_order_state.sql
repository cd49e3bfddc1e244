SELECT numero, seq AS last_seq, situacao.nome AS situacao, cliente.id AS id_cliente, data_criacao, valor_total,
       count(*) OVER w AS doc_count, min(fetched_at) OVER w AS first_fetched_at
FROM order_docs
WHERE numero IS NOT NULL
WINDOW w AS (PARTITION BY numero)
QUALIFY seq = max(seq) OVER w
