SELECT listing_code, arg_max(price, line_no) AS price_brl, arg_max(file_id, line_no) AS file_id,
       min(price) AS lowest_price, count(*) AS seen_count
FROM {{exported_prices}}
GROUP BY listing_code
