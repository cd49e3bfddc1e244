WITH versions AS (
    SELECT 'clientes' AS table_name, id_cliente AS record_id, false AS is_new, to_json(t) AS content
    FROM {{dim_customers}} t
    UNION ALL SELECT 'clientes', id_cliente, true, to_json(t) FROM {{reloaded_customers}} t
    UNION ALL SELECT 'produtos', id_produto, false, to_json(t) FROM {{dim_products}} t
    UNION ALL SELECT 'produtos', id_produto, true, to_json(t) FROM {{reloaded_products}} t
),
compared AS (
    SELECT table_name, record_id, json_keys(any_value(content)) AS names,
           coalesce(list(content ORDER BY content) FILTER (NOT is_new), []) AS earlier,
           coalesce(list(content ORDER BY content) FILTER (is_new), []) AS later
    FROM versions
    GROUP BY table_name, record_id
)
SELECT table_name, record_id,
       CASE WHEN len(earlier) = 0 THEN 'added' WHEN len(later) = 0 THEN 'removed' ELSE 'changed' END AS outcome,
       len(earlier) AS old_rows, len(later) AS new_rows,
       CASE WHEN outcome = 'changed' THEN coalesce(array_to_string(
           [name FOR name IN names
            IF list_sort(list_distinct([json_extract(x, name)::VARCHAR FOR x IN earlier]))
               <> list_sort(list_distinct([json_extract(x, name)::VARCHAR FOR x IN later]))], ','), '')
       END AS changed_columns
FROM compared
WHERE earlier <> later
