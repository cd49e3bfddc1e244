WITH lines AS (FROM marketplace_lines)
SELECT * FROM {{orders_of_lines}}
