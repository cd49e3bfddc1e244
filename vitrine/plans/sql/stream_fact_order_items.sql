WITH documents AS (FROM order_docs WHERE numero IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY numero))
SELECT * FROM {{sales_of_documents}}
