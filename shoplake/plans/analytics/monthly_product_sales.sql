SELECT product_id, strftime(sold_at, '%Y-%m') AS month, count(*) AS n_sales, sum(quantity)::BIGINT AS units_sold,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
FROM shop_sales
GROUP BY ALL
