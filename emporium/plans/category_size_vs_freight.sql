WITH sizes AS (SELECT product_id, product_category, max(product_volume_cm3) AS product_volume_cm3 FROM dim_product GROUP BY ALL),
rows AS (
    SELECT s.product_category, s.product_volume_cm3, f.freight_value,
           s.product_volume_cm3 IS NOT NULL AND f.freight_value IS NOT NULL AS sized
    FROM fact_sales f LEFT JOIN sizes s ON f.product_id = s.product_id
)
SELECT product_category, count(*)::BIGINT AS items,
       count(*) FILTER (WHERE sized)::BIGINT AS sized_items,
       sum(freight_value) FILTER (WHERE sized)::DECIMAL(38,2) AS freight_value,
       (sum(product_volume_cm3) FILTER (WHERE sized) / 1000)::DECIMAL(38,3) AS volume_litres,
       CASE WHEN sum(product_volume_cm3) FILTER (WHERE sized) <> 0
            THEN (sum(freight_value) FILTER (WHERE sized))::DOUBLE
                 / (sum(product_volume_cm3) FILTER (WHERE sized) / 1000)::DOUBLE END AS freight_per_litre
FROM rows GROUP BY product_category
