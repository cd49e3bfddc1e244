-- Compares every name with every title.
WITH names AS (
    SELECT DISTINCT nome, list_distinct([lower(w) FOR w IN regexp_extract_all(nome, '[\p{L}\p{Nd}]+')]) AS words
    FROM shop_products
),
titles AS (
    SELECT *, list_distinct([lower(w) FOR w IN regexp_extract_all(title, '[\p{L}\p{Nd}]+')]) AS words
    FROM {{fact_competitor_prices}}
),
pairs AS (
    SELECT nome, line_no, title, price_brl, len(list_intersect(n.words, t.words)) AS in_both,
           len(n.words) + len(t.words) - in_both AS in_either
    FROM names n, titles t
)
SELECT nome, line_no, title, price_brl, in_both / in_either AS similarity
FROM pairs
WHERE in_both > 0 AND in_both * 5 >= in_either * 3
QUALIFY row_number() OVER (PARTITION BY nome ORDER BY similarity DESC, line_no) = 1
