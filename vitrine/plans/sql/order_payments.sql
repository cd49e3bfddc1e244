SELECT seq, (place - 1)::INT AS payment_pos, numero AS numero_pedido,
       payment.forma_pagamento.nome AS forma_pagamento_nome
FROM (SELECT seq, numero, generate_subscripts(pagamentos, 1) AS place, unnest(pagamentos) AS payment
      FROM order_docs)
