-- The customer dimension, with addresses from the relation named documents.
WITH addresses AS (
    SELECT endereco_entrega.cpf, endereco_entrega.cep, endereco_entrega.cidade, endereco_entrega.estado
    FROM documents
    QUALIFY row_number() OVER (PARTITION BY endereco_entrega.cpf ORDER BY retry_round, seq) = 1
)
SELECT DISTINCT id AS id_cliente, nome AS nome_cliente, cpf, sexo, data_nascimento, email, data_criacao,
       cep AS cep_cliente, cidade AS cidade_cliente, estado AS estado_cliente
FROM shop_customers LEFT JOIN addresses USING (cpf)
