WITH checks AS (
    SELECT seq, 'subtotal' AS check_name, numero, valor_subtotal AS stated,
           coalesce(list_sum([item.preco_subtotal FOR item IN itens]), 0)::DECIMAL(28, 2) AS computed
    FROM order_docs
    UNION ALL
    SELECT seq, 'total', numero, valor_total,
           (coalesce(valor_subtotal, 0) - coalesce(valor_desconto, 0) + coalesce(valor_envio, 0))::DECIMAL(28, 2)
    FROM order_docs
)
SELECT *, (stated - computed)::DECIMAL(28, 2) AS difference FROM checks WHERE stated IS DISTINCT FROM computed
