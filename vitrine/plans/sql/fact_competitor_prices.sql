SELECT line_no, unless_missing(listing_code) AS listing_code, unless_missing(title) AS title,
       unless_missing(color) AS color, reais(price_brl) AS price_brl, unless_missing(details) AS details
FROM competitor_listings
