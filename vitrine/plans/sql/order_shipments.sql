SELECT seq, (place - 1)::INT AS shipment_pos, numero AS numero_pedido, shipment.id, shipment.valor
FROM (SELECT seq, numero, generate_subscripts(envios, 1) AS place, unnest(envios) AS shipment FROM order_docs)
