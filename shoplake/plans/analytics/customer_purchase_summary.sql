WITH favourites AS (
    SELECT s.customer_email, p.category
    FROM shop_sales s JOIN products p ON p.id = s.product_id
    WHERE p.category IS NOT NULL
    GROUP BY s.customer_email, p.category
    QUALIFY row_number() OVER (PARTITION BY s.customer_email ORDER BY count(*) DESC, p.category) = 1
)
SELECT c.id, c.email, count(s.id) AS n_sales, count(DISTINCT s.product_id) AS n_products,
       coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue, min(s.sold_at) AS first_sold_at,
       max(s.sold_at) AS last_sold_at, f.category AS top_category
FROM shop_customers c
LEFT JOIN shop_sales s ON s.customer_email = c.email
LEFT JOIN favourites f ON f.customer_email = c.email
GROUP BY ALL
