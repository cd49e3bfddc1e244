SELECT DISTINCT numero FROM {{reconcile_orders}}
