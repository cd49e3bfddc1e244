SELECT * FROM order_docs WHERE numero IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY numero)
