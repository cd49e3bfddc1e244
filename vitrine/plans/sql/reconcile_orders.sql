SELECT page_id, record_pos, numero, resource_uri
FROM {{summaries}} ANTI JOIN {{found_orders}} USING (numero)
WHERE numero IS NOT NULL
