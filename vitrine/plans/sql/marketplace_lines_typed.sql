WITH lines AS (FROM marketplace_lines)
SELECT line_no, id_pedido, mes_num, data_pedido, valor, frete, delivered,
       ano || mes || dia IS NOT NULL AND data_pedido IS NULL AS bad_date,
       (value_cell IS NOT NULL AND valor IS NULL) OR (freight_cell IS NOT NULL AND frete IS NULL) AS bad_money
FROM {{typed_lines}}
