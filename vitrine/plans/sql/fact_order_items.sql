WITH documents AS (FROM order_docs)
SELECT * FROM {{sales_of_documents}}
