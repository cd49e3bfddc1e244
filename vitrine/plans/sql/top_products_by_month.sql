WITH monthly AS (
    SELECT ds, id_produto, max(nome_produto) AS nome_produto, sum(qtd_produto)::DECIMAL(28, 4) AS total_vendido,
           row_number() OVER (PARTITION BY ds ORDER BY sum(qtd_produto) DESC, id_produto) AS place
    FROM {{sales}}
    WHERE ds IS NOT NULL AND id_produto IS NOT NULL AND qtd_produto IS NOT NULL
    GROUP BY ds, id_produto
)
SELECT m.ds, m.place::INT AS place, m.id_produto, m.nome_produto, m.total_vendido, b.place AS previous_place
FROM monthly m LEFT JOIN monthly b ON b.id_produto = m.id_produto AND b.ds = m.ds - INTERVAL 1 MONTH
WHERE m.place <= 5
