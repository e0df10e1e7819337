WITH bought AS (
    SELECT DISTINCT s.person, c.product_category AS category
    FROM sales_people s JOIN product_categories c ON s.product_id = c.product_id
    WHERE s.order_status_group = 'Completed' AND s.person IS NOT NULL AND c.product_category IS NOT NULL
),
buyers AS (SELECT category, count(*) AS people FROM bought GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS people_both
    FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category
    GROUP BY ALL
)
SELECT category_a, category_b, a.people AS people_a, b.people AS people_b, people_both,
       people_both::DOUBLE * (SELECT count(DISTINCT person) FROM bought) / (a.people::DOUBLE * b.people) AS lift
FROM pairs JOIN buyers a ON a.category = category_a JOIN buyers b ON b.category = category_b
