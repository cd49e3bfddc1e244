SELECT max(missing_before) AS listed, sum(found_orders)::BIGINT AS fetched,
       max(missing_after) AS missing_before_recovery, min(missing_after) AS missing
FROM {{recovery_rounds}}
