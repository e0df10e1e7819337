SELECT round(s.v, 2)::DECIMAL(38,2) AS staging_item_revenue, round(t.v, 2)::DECIMAL(38,2) AS fact_item_revenue,
       round(t.v - s.v, 2)::DECIMAL(38,2) AS difference
FROM (SELECT sum(price)::DECIMAL(38,2) AS v FROM stg_order_items) s, (SELECT sum(price)::DECIMAL(38,2) AS v FROM fact_sales) t
