SELECT p.category, count(*) AS n_sales, sum(s.quantity)::BIGINT AS units_sold,
       coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue, sum(s.total)::DOUBLE / count(s.total) AS avg_ticket
FROM shop_sales s JOIN products p ON p.id = s.product_id
WHERE p.category IS NOT NULL
GROUP BY p.category
