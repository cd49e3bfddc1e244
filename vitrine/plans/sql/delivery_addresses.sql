SELECT *, seq = min(seq) OVER (PARTITION BY cpf) AS is_first
FROM (SELECT seq, numero AS numero_pedido, endereco_entrega.* FROM order_docs)
WHERE coalesce(id::VARCHAR, nome, cpf, cep, cidade, estado) IS NOT NULL
