SELECT min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date FROM stg_orders
