SELECT p.id, p.name, p.category, p.price, p.stock, coalesce(sum(s.quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue, count(s.id) AS n_sales
FROM products p LEFT JOIN shop_sales s ON s.product_id = p.id
GROUP BY ALL
ORDER BY units_sold DESC, p.id
