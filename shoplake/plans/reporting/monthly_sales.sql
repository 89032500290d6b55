SELECT strftime(sold_at, '%Y-%m') AS month, count(*) AS n_sales, sum(total)::DECIMAL(20, 2) AS revenue
FROM shop_sales
WHERE sold_at >= TIMESTAMP '2024-06-15'
GROUP BY ALL
