WITH documents AS {{latest_documents}}
SELECT * FROM {{sales_of_documents}}
UNION ALL BY NAME
SELECT * EXCLUDE (inserted_at) FROM order_facts ANTI JOIN documents ON id_pedido = numero
