WITH files AS (
    SELECT *, NOT collides AND list_has_all(names, if(feed = 'listings', ['price_brl'], [
                  'id_pedido', 'id_cliente', 'id_produto', 'ano', 'mes', 'dia', 'estado_cliente', 'cidade_cliente',
                  'situacao_pedido', 'soma_de_preco_real', 'soma_de_preco_frete_real'])) AS loaded
    FROM {{export_names}}
),
records AS (SELECT * FROM {{export_records}} JOIN files USING (file_id) WHERE loaded),
lines AS (
    SELECT line_no, cells['id_pedido'] AS id_pedido, cells['id_cliente'] AS id_cliente,
           cells['id_produto'] AS id_produto, cells['ano'] AS ano, cells['mes'] AS mes, cells['dia'] AS dia,
           cells['estado_cliente'] AS estado_cliente, cells['cidade_cliente'] AS cidade_cliente,
           cells['situacao_pedido'] AS situacao_pedido, cells['soma_de_preco_real'] AS soma_de_preco_real,
           cells['soma_de_preco_frete_real'] AS soma_de_preco_frete_real
    FROM records
    WHERE feed = 'marketplace'
),
prices AS (SELECT reais(cell) AS price FROM (SELECT cells['price_brl'] AS cell FROM records WHERE feed = 'listings')),
facts AS (
    SELECT 'listings' AS feed, count(*) AS row_count, count(*) - count(price) AS null_count, sum(price) AS total
    FROM prices
    UNION ALL
    SELECT 'marketplace', count(*), count(*) - count(data_pedido), sum(valor_total) FROM {{orders_of_lines}}
)
SELECT feed,
       (SELECT count(*) FROM files WHERE files.feed = facts.feed AND loaded) AS files_loaded,
       (SELECT count(*) FROM files WHERE files.feed = facts.feed AND NOT loaded) AS files_rejected,
       row_count, null_count, coalesce(total, 0)::DECIMAL(28, 2) AS amount_total
FROM facts
