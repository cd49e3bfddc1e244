SELECT page_id, record_pos, page_offset, record_id AS numero, resource_uri
FROM {{scan_paged_json}}
WHERE endpoint = 'pedido'
