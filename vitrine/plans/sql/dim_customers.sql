WITH documents AS (SELECT 0 AS retry_round, * FROM order_docs)
SELECT * FROM {{customers_of_documents}}
