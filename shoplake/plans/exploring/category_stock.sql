SELECT category, coalesce(sum(stock), 0)::BIGINT AS total_stock
FROM products
WHERE category IS NOT NULL
GROUP BY category
