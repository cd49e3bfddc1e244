SELECT * FROM {{fact_marketplace_orders}}
