SELECT p.seq, p.id, coalesce(p.sku, '') AS sku, if(c.seq IS NULL, 'repeated_sku', c.reason) AS reason
FROM shop_products p LEFT JOIN {{catalogue}} c ON c.seq = p.seq
WHERE c.seq IS NULL OR c.reason IS NOT NULL
