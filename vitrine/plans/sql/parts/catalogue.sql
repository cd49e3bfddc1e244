-- The first combination of each SKU, found by listing every combination, and why it is dropped if it is.
WITH products AS (
    SELECT s.*, p.id, p.nome, p.tipo, p.removido, p.resource_uri
    FROM {{parse_sku}} s JOIN shop_products p USING (seq)
),
bases AS (SELECT sku_base, nome, min(seq) AS seq FROM products WHERE is_base GROUP BY ALL),
combinations AS (
    SELECT p.*, coalesce(p.nome, b.nome) AS nome_produto, r.cheio, r.promocional,
           row_number() OVER (ORDER BY p.seq, b.seq, r.seq) AS turn
    FROM products p
    LEFT JOIN bases b ON b.sku_base = p.sku_base
    LEFT JOIN shop_prices r ON r.produto = p.resource_uri
),
donors AS (
    SELECT nome_produto,
           arg_min(cheio, turn) FILTER (cheio IS NOT NULL) AS cheio,
           arg_min(promocional, turn) FILTER (promocional IS NOT NULL) AS promocional
    FROM combinations
    GROUP BY nome_produto
)
SELECT seq, id AS id_produto, nome_produto, removido, tipo AS tipo_produto, cor_estampa, numero_tamanho,
       coalesce(c.cheio, d.cheio) AS preco_cheio,
       coalesce(c.promocional, d.promocional) AS preco_promocional,
       first_word(nome_produto) AS categoria,
       CASE WHEN tipo = 'normal' THEN 'type_normal'
            WHEN sku ILIKE '%duplicado%' OR nome_produto ILIKE '%duplicado%' THEN 'duplicate_marker'
            WHEN sku ILIKE '%produto-rascunho%' THEN 'draft' END AS reason
FROM combinations c LEFT JOIN donors d USING (nome_produto)
QUALIFY turn = min(turn) OVER (PARTITION BY sku)
