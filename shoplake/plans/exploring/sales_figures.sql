SELECT if(grouping(p.category) = 1, 'all', 'category') AS level, p.category, count(*) AS n_sales,
       coalesce(sum(s.quantity), 0)::BIGINT AS units_sold, coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue,
       sum(s.total)::DOUBLE / count(s.total) AS avg_ticket
FROM shop_sales s JOIN products p ON p.id = s.product_id
GROUP BY ROLLUP (p.category)
HAVING grouping(p.category) = 1 OR p.category IS NOT NULL
