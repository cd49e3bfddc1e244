SELECT file_id, line_no, cells['listing_code'] AS listing_code, cells['price_brl'] AS cell, reais(cell) AS price
FROM {{export_records}} JOIN competitor_files USING (file_id)
WHERE feed = 'listings' AND listing_code IS NOT NULL AND price IS NOT NULL
