WITH exports AS (
    SELECT listing_code, file_id, arg_max(price, line_no) AS price_brl FROM {{exported_prices}} GROUP BY ALL
),
changes AS (
    SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY listing_code) AS places
    FROM exports
    WINDOW w AS (PARTITION BY listing_code ORDER BY file_id)
    QUALIFY price_brl IS DISTINCT FROM lag(price_brl) OVER w
)
SELECT listing_code, (row_number() OVER w)::INT AS version_no, price_brl, file_id AS from_file,
       lead(file_id) OVER w AS to_file, to_file IS NULL AS is_current,
       coalesce(lead(place) OVER w, places + 1) - place AS file_count
FROM changes
WINDOW w AS (PARTITION BY listing_code ORDER BY file_id)
