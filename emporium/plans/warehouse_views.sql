-- Staging and model tables as DuckDB common table expressions over the raw
-- tables (shop_orders, customers, order_items, order_payments,
-- order_reviews, products, sellers, category_translation).  A second,
-- SQL-only statement of the warehouse, used to cross-check the DataFrame
-- jobs.  Each query's SQL is appended to this list of definitions.
stg_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           lower(trim(customer_city, ' ')) AS customer_city,
           upper(trim(customer_state, ' ')) AS customer_state
    FROM customers
),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix,
           lower(trim(seller_city, ' ')) AS seller_city,
           upper(trim(seller_state, ' ')) AS seller_state
    FROM sellers
),
stg_products AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english,
           p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
           coalesce(substring(t.product_category_name_english, 1, 100), 'Unknown') AS product_category,
           (p.product_length_cm::HUGEINT * p.product_height_cm::HUGEINT
            * p.product_width_cm::HUGEINT)::DECIMAL(20,0) AS product_volume_cm3
    FROM products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
stg_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
           (coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(11,2) AS gross_item_value
    FROM order_items
),
stg_order_payments AS (
    SELECT order_id,
           count(*)::BIGINT AS payment_count,
           sum(payment_value)::DECIMAL(20,2) AS total_payment_value,
           max(payment_installments) AS max_installments,
           string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_methods
    FROM order_payments
    GROUP BY order_id
),
stg_order_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM order_reviews
),
order_dates AS (
    SELECT *,
           order_purchase_timestamp::DATE AS p_day,
           order_delivered_customer_date::DATE AS d_day,
           order_estimated_delivery_date::DATE AS e_day
    FROM shop_orders
),
stg_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
           p_day AS purchase_date,
           year(p_day)::INTEGER AS purchase_year,
           month(p_day)::INTEGER AS purchase_month_number,
           quarter(p_day)::INTEGER AS purchase_quarter,
           monthname(p_day) AS purchase_month_name,
           CASE WHEN lower(order_status) = 'delivered' THEN 'Completed' ELSE 'Other' END AS order_status_group,
           (d_day - p_day)::DECIMAL(10,2) AS total_delivery_days,
           CASE WHEN d_day IS NULL THEN NULL
                WHEN e_day IS NOT NULL AND d_day > e_day THEN 'Late' ELSE 'On time' END AS delivery_performance,
           (d_day - e_day)::INTEGER AS days_vs_estimate,
           CASE WHEN d_day IS NULL THEN NULL
                WHEN e_day IS NOT NULL AND d_day > e_day THEN 1 ELSE 0 END AS is_late_delivery
    FROM order_dates
),
dim_customer AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM stg_customers
),
dim_product AS (
    SELECT DISTINCT product_id, product_category, product_name_lenght, product_description_lenght,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
           product_width_cm, product_volume_cm3
    FROM stg_products
),
dim_seller AS (
    SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM stg_sellers
),
calendar_days AS (
    SELECT unnest(generate_series(min(purchase_date)::TIMESTAMP, max(purchase_date)::TIMESTAMP,
                                  INTERVAL 1 DAY))::DATE AS calendar_date
    FROM stg_orders
    HAVING min(purchase_date) IS NOT NULL
),
dim_date AS (
    SELECT calendar_date,
           year(calendar_date)::INTEGER AS year,
           quarter(calendar_date)::INTEGER AS quarter_number,
           'Q' || quarter(calendar_date) AS quarter_name,
           month(calendar_date)::INTEGER AS month_number,
           monthname(calendar_date) AS month_name,
           strftime(calendar_date, '%b') AS month_short,
           strftime(calendar_date, '%Y-%m') AS year_month,
           (year(calendar_date) * 100 + month(calendar_date))::INTEGER AS year_month_number,
           day(calendar_date)::INTEGER AS day_of_month,
           isodow(calendar_date)::INTEGER AS day_of_week_number,
           dayname(calendar_date) AS day_name,
           week(calendar_date)::INTEGER AS week_number,
           isodow(calendar_date) IN (6, 7) AS is_weekend
    FROM calendar_days
),
latest_review_per_order AS (
    SELECT order_id, review_score FROM (
        SELECT order_id, review_score,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY review_answer_timestamp DESC NULLS LAST,
                                           review_id DESC NULLS LAST,
                                           review_score DESC NULLS LAST) AS rn
        FROM stg_order_reviews
    ) WHERE rn = 1
),
fact_sales AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, o.purchase_date,
           o.order_status, o.order_status_group, i.price, i.freight_value, i.gross_item_value,
           o.total_delivery_days, o.days_vs_estimate, o.delivery_performance, o.is_late_delivery,
           r.review_score
    FROM stg_order_items i
    JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN latest_review_per_order r ON i.order_id = r.order_id
),
fact_order_payment AS (
    SELECT o.order_id, o.customer_id, o.purchase_date, o.order_status, o.order_status_group,
           p.payment_count, p.total_payment_value, p.max_installments, p.payment_methods
    FROM stg_orders o JOIN stg_order_payments p ON o.order_id = p.order_id
),
fact_reviews AS (
    SELECT r.review_id, r.order_id, o.customer_id, o.purchase_date, o.order_status, o.order_status_group,
           o.total_delivery_days, o.days_vs_estimate, o.delivery_performance, o.is_late_delivery,
           r.review_score, r.review_comment_title, r.review_comment_message, r.review_creation_date,
           r.review_answer_timestamp
    FROM stg_order_reviews r JOIN stg_orders o ON r.order_id = o.order_id
),
sales_people AS (
    SELECT f.*, i.customer_unique_id AS person
    FROM fact_sales f
    LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM dim_customer) i
           ON f.customer_id = i.customer_id
),
customer_states AS (
    SELECT DISTINCT customer_id, customer_state FROM dim_customer
),
product_categories AS (
    SELECT DISTINCT product_id, product_category FROM dim_product
),
seller_states AS (
    SELECT DISTINCT seller_id, seller_state FROM dim_seller
)
