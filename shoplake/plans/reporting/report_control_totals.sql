WITH highest_prices AS (
    SELECT max(price) AS amount FROM products GROUP BY category
), category_revenue AS (
    SELECT sum(s.total) AS amount FROM shop_sales s JOIN products p ON p.id = s.product_id GROUP BY p.category
), best_sellers AS (
    SELECT sum(s.total) AS amount, row_number() OVER (ORDER BY coalesce(sum(s.quantity), 0) DESC, p.id) AS position
    FROM products p LEFT JOIN shop_sales s ON s.product_id = p.id
    GROUP BY p.id
), dashboard AS (
    SELECT sum(total) AS amount FROM shop_sales WHERE sold_at >= TIMESTAMP '2024-06-15' GROUP BY last_day(sold_at)
    UNION ALL
    SELECT amount FROM best_sellers WHERE position <= 5
), controls (report, n_rows, total) AS (
    SELECT 'product_list', count(*), sum(price) FROM products
    UNION ALL SELECT 'category_product_stats', count(*), sum(amount) FROM highest_prices
    UNION ALL SELECT 'category_sales_summary', count(*), sum(amount) FROM category_revenue
    UNION ALL SELECT 'top_products', count(*), sum(amount) FROM best_sellers WHERE position <= 10
    UNION ALL SELECT 'dashboard', count(*), sum(amount) FROM dashboard
)
SELECT report, n_rows, coalesce(total, 0)::DECIMAL(30, 2) AS control_total, TIMESTAMP '2025-06-16' AS generated_at
FROM controls
