-- The fields that later steps read, from the JSON column doc of the relation named responses.
SELECT retry_round, seq,
       TRY_CAST(regexp_extract(doc ->> '$.numero', '^[+-]?[0-9]+$') AS BIGINT) AS numero,
       TRY_CAST(regexp_replace(doc ->> '$.data_criacao', '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP)
           AS data_criacao,
       TRY_CAST(doc ->> '$.valor_envio' AS DECIMAL(18, 2)) AS valor_envio,
       TRY_CAST(doc ->> '$.valor_subtotal' AS DECIMAL(18, 2)) AS valor_subtotal,
       TRY_CAST(doc ->> '$.valor_total' AS DECIMAL(18, 2)) AS valor_total,
       struct_pack(id := TRY_CAST(regexp_extract(doc ->> '$.cliente.id', '^[+-]?[0-9]+$') AS BIGINT)) AS cliente,
       struct_pack(nome := doc ->> '$.situacao.nome') AS situacao,
       [struct_pack(nome := item ->> '$.nome',
                    preco_venda := TRY_CAST(item ->> '$.preco_venda' AS DECIMAL(18, 2)),
                    produto := item ->> '$.produto',
                    quantidade := TRY_CAST(item ->> '$.quantidade' AS DECIMAL(18, 4)))
        FOR item IN json_extract(doc, '$.itens[*]')] AS itens,
       [struct_pack(forma_pagamento := struct_pack(nome := payment ->> '$.forma_pagamento.nome'))
        FOR payment IN json_extract(doc, '$.pagamentos[*]')] AS pagamentos,
       struct_pack(cpf := doc ->> '$.endereco_entrega.cpf',
                   cep := doc ->> '$.endereco_entrega.cep',
                   cidade := doc ->> '$.endereco_entrega.cidade',
                   estado := doc ->> '$.endereco_entrega.estado') AS endereco_entrega
FROM responses
