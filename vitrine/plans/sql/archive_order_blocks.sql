WITH blocks AS (
    SELECT *, (row_number() OVER (ORDER BY page_offset, page_id, record_pos) - 1) // 500 + 1 AS block_no
    FROM {{summaries}}
)
SELECT block_no,
       count(DISTINCT (page_id, record_pos)) AS summary_count,
       count(d.seq) AS doc_count,
       coalesce(sum(len(d.itens)), 0)::BIGINT AS item_count,
       coalesce(sum(d.valor_total), 0)::DECIMAL(28, 2) AS valor_total
FROM blocks b LEFT JOIN order_docs d ON d.numero = CASE WHEN b.resource_uri <> '' THEN b.numero END
GROUP BY block_no
