WITH series AS {{category_series}},
steps AS (SELECT categoria, max(ds) AS last_month, unnest(range(1, 7))::INT AS step_no FROM series GROUP BY categoria)
SELECT categoria, unnest(['month_start', 'month_end']) AS anchor, ds, 0 AS step_no FROM series
UNION ALL
SELECT categoria, 'month_start', (last_month + to_months(step_no))::DATE, step_no FROM steps
UNION ALL
SELECT categoria, 'month_end', (last_month + to_months(step_no))::DATE - 1, step_no FROM steps
