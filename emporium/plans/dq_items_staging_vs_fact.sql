SELECT s.n AS staging_order_items, f.n AS fact_sales_rows, (f.n - s.n)::BIGINT AS difference
FROM (SELECT count(*)::BIGINT AS n FROM stg_order_items) s, (SELECT count(*)::BIGINT AS n FROM fact_sales) f
