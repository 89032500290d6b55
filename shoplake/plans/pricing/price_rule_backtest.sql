WITH paid AS (
    SELECT p.category, s.unit_price,
           CASE category WHEN 'Electrónicos' THEN 200 WHEN 'Gaming' THEN 150 WHEN 'Accesorios' THEN 50 ELSE 100 END
               * greatest(150, 200 - p.stock::BIGINT) / 100 AS estimate
    FROM shop_sales s JOIN products p ON p.id = s.product_id
    WHERE s.quantity > 0 AND s.unit_price IS NOT NULL AND p.stock IS NOT NULL
)
SELECT category, count(*) AS n_sales, sum(unit_price)::DOUBLE / count(*) AS mean_price, avg(estimate) AS mean_estimate,
       avg(abs(estimate - unit_price)) AS mae, sqrt(avg(pow(estimate - unit_price, 2))) AS rmse
FROM paid
GROUP BY category
