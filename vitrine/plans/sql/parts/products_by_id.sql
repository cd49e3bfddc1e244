SELECT * FROM {{catalogue}}
WHERE reason IS NULL AND id_produto IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY id_produto)
