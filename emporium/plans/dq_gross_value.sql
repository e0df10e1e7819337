SELECT count(*) FILTER (WHERE gross_item_value IS NOT NULL
                        AND gross_item_value <> coalesce(price, 0) + coalesce(freight_value, 0))::BIGINT
       AS inconsistent_gross_item_rows
FROM stg_order_items
