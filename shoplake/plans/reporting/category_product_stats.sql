SELECT category, count(*) AS n_products, sum(price)::DOUBLE / count(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, sum(stock)::BIGINT AS total_stock,
       (row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST))::INT AS position
FROM products
GROUP BY category
