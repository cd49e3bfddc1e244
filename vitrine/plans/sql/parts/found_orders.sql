SELECT numero, 0 AS retry_round FROM order_docs
UNION ALL
SELECT numero, retry_round FROM {{recovered_documents}} WHERE retry_round BETWEEN 1 AND 5
