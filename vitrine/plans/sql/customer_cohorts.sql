WITH activity AS (
    SELECT DISTINCT id_cliente, ds, min(ds) OVER (PARTITION BY id_cliente) AS cohort
    FROM {{sales}}
    WHERE id_cliente IS NOT NULL AND ds IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT id_cliente) AS cohort_size FROM activity GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, ds)::INT AS months_since, count(*) AS active_customers, cohort_size,
       count(*) / cohort_size AS retention
FROM activity JOIN sizes USING (cohort)
GROUP BY cohort, ds, cohort_size
