SELECT lower(first_word(title)) AS categoria, price_brl AS price FROM {{fact_competitor_prices}} WHERE price_brl > 0
