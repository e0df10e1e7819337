SELECT r.n AS raw_order_items, s.n AS staging_order_items, (s.n - r.n)::BIGINT AS difference
FROM (SELECT count(*)::BIGINT AS n FROM order_items) r, (SELECT count(*)::BIGINT AS n FROM stg_order_items) s
