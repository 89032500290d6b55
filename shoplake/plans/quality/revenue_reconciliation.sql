SELECT strftime(s.sold_at, '%Y-%m') AS month,
       CASE WHEN p.id IS NULL THEN 'no_product' WHEN p.category IS NULL THEN 'no_category' ELSE 'categorised' END
           AS scope,
       count(*) AS n_sales, count(*) - count(s.total) AS n_no_total,
       coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (s.total <> s.unit_price::DECIMAL(21, 2) * s.quantity) AS n_mismatched,
       coalesce(sum(s.total - s.unit_price::DECIMAL(21, 2) * s.quantity), 0)::DECIMAL(32, 2) AS gap
FROM shop_sales s LEFT JOIN products p ON p.id = s.product_id
GROUP BY ALL
