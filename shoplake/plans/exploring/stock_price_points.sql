SELECT stock, price, count(*) AS n_products
FROM products
WHERE stock IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
