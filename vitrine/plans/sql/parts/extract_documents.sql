WITH responses AS (FROM {{extract_records}} WHERE endpoint = 'pedido_bloco')
SELECT * FROM {{typed_documents}}
