WITH published AS (
    SELECT category, total,
           sold_at >= TIMESTAMP '2025-01-01' AND sold_at < TIMESTAMP '2025-06-16' AS is_current,
           sold_at >= TIMESTAMP '2024-01-01' AND sold_at < TIMESTAMP '2024-06-16' AS is_earlier
    FROM shop_sales s JOIN products p ON p.id = s.product_id
    WHERE length(name) <= 100 AND (length(category) > 50) IS NOT TRUE
      AND (length(customer_name) > 100 OR length(customer_email) > 100) IS NOT TRUE
)
SELECT category,
       count(*) FILTER (is_current) AS n_sales, sum(total) FILTER (is_current) AS revenue,
       count(*) FILTER (is_earlier) AS n_sales_before, sum(total) FILTER (is_earlier) AS revenue_before,
       revenue::DOUBLE / nullif(revenue_before, 0)::DOUBLE - 1 AS growth
FROM published
WHERE is_current OR is_earlier
GROUP BY category
