-- The retry responses that hold an order.
WITH responses AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc FROM order_retries
)
SELECT * FROM {{typed_documents}} WHERE numero IS NOT NULL
