-- The relation named lines, typed.
WITH cells AS (
    SELECT line_no, situacao_pedido,
           unless_missing(id_pedido) AS id_pedido, unless_missing(id_cliente) AS id_cliente,
           unless_missing(id_produto) AS id_produto,
           unless_missing(ano) AS ano, unless_missing(mes) AS mes, unless_missing(dia) AS dia,
           unless_missing(estado_cliente) AS estado, unless_missing(cidade_cliente) AS cidade,
           unless_missing(soma_de_preco_real) AS value_cell, unless_missing(soma_de_preco_frete_real) AS freight_cell
    FROM lines
)
SELECT *,
       lpad(list_position(['janeiro', 'fevereiro', 'marco', 'abril', 'maio', 'junho', 'julho', 'agosto',
                           'setembro', 'outubro', 'novembro', 'dezembro'],
                          replace(lower(mes), 'março', 'marco'))::VARCHAR, 2, '0') AS mes_num,
       CASE WHEN regexp_full_match(ano, '[0-9]{4}') AND ano <> '0000' AND regexp_full_match(dia, '[0-9]{1,2}')
            THEN TRY_CAST(ano || '-' || mes_num || '-' || dia AS DATE) END AS data_pedido,
       reais(value_cell) AS valor, reais(freight_cell) AS frete,
       coalesce(lower(situacao_pedido) = 'delivered', false) AS delivered
FROM cells
