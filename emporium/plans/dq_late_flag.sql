SELECT count(*) FILTER (WHERE (days_vs_estimate > 0 AND is_late_delivery IS NOT NULL AND is_late_delivery <> 1)
                           OR (days_vs_estimate <= 0 AND is_late_delivery IS NOT NULL AND is_late_delivery <> 0))::BIGINT
       AS inconsistent_late_delivery_rows
FROM stg_orders
