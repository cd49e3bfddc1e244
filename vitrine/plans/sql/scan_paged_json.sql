SELECT page_id, record_pos, endpoint, page_offset,
       TRY_CAST(regexp_extract(record ->> if(endpoint = 'pedido', '$.numero', '$.id'), '^[+-]?[0-9]+$') AS BIGINT)
           AS record_id,
       record ->> if(endpoint = 'produto_preco', '$.produto', '$.resource_uri') AS resource_uri
FROM {{page_records}}
