SELECT count(*) FILTER (WHERE (is_late_delivery = 1 AND delivery_performance IS NOT NULL AND delivery_performance <> 'Late')
                           OR (is_late_delivery = 0 AND delivery_performance IS NOT NULL AND delivery_performance <> 'On time'))::BIGINT
       AS inconsistent_delivery_classification
FROM stg_orders
