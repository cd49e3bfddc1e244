-- The marketplace order fact of the relation named lines.
SELECT id_pedido,
       first(id_cliente ORDER BY line_no) FILTER (id_cliente IS NOT NULL) AS id_cliente,
       first(data_pedido ORDER BY line_no) FILTER (data_pedido IS NOT NULL) AS data_pedido,
       first(estado ORDER BY line_no) FILTER (estado IS NOT NULL) AS estado,
       first(cidade ORDER BY line_no) FILTER (cidade IS NOT NULL) AS cidade,
       coalesce(sum(valor), 0)::DECIMAL(28, 2) AS valor_total,
       coalesce(sum(frete), 0)::DECIMAL(28, 2) AS frete_total,
       count(id_produto) AS qtd_itens,
       valor_total::DOUBLE / nullif(qtd_itens, 0) AS ticket_medio
FROM {{typed_lines}}
WHERE delivered AND id_pedido IS NOT NULL
GROUP BY id_pedido
