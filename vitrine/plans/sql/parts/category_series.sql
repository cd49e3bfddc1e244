SELECT categoria, ds, sum(revenue) AS y
FROM {{sales}}
WHERE ds IS NOT NULL AND revenue IS NOT NULL
GROUP BY ALL
