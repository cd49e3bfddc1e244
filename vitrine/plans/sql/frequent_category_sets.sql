-- Grows each frequent set by one greater category at a time.
WITH RECURSIVE bought AS (
    SELECT DISTINCT id_pedido, lower(categoria) AS item
    FROM {{sales}}
    WHERE id_pedido IS NOT NULL AND categoria IS NOT NULL
),
baskets AS (SELECT count(DISTINCT id_pedido) AS total FROM bought),
contained(id_pedido, items) AS (
    SELECT id_pedido, [item] FROM bought
    UNION ALL
    SELECT c.id_pedido, list_append(c.items, b.item)
    FROM (FROM contained QUALIFY count(*) OVER (PARTITION BY items) * 200 >= greatest((FROM baskets), 400)) c
    JOIN bought b ON b.id_pedido = c.id_pedido AND b.item > c.items[-1]
)
SELECT array_to_string(items, ' ') AS categories, len(items)::INT AS set_size, count(*) AS order_count,
       count(*) / (FROM baskets) AS support
FROM contained
GROUP BY items
HAVING count(*) >= 2 AND count(*) * 200 >= (FROM baskets)
