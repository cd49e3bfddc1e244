SELECT numero, min(p.fetched_at) AS listed_at, min(d.fetched_at) AS document_at, document_at IS NULL AS pending
FROM {{summaries}} JOIN api_pages p USING (page_id) LEFT JOIN order_docs d USING (numero)
WHERE numero IS NOT NULL
GROUP BY numero
