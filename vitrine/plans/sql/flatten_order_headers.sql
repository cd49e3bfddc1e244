SELECT seq, numero, data_criacao, valor_desconto, valor_envio, valor_subtotal, valor_total,
       cliente.id AS cliente_id,
       cliente.resource_uri AS cliente_resource_uri,
       situacao.nome AS situacao_nome,
       endereco_entrega.id AS endereco_entrega_id,
       endereco_entrega.nome AS endereco_entrega_nome,
       endereco_entrega.cpf AS endereco_entrega_cpf,
       endereco_entrega.cep AS endereco_entrega_cep,
       endereco_entrega.cidade AS endereco_entrega_cidade,
       endereco_entrega.estado AS endereco_entrega_estado,
       string_split(trim(cliente.resource_uri, '/'), '/')[-1] AS cliente_uri_id
FROM order_docs
