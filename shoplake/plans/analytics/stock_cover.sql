WITH sold AS (
    SELECT p.id, p.category, p.stock, coalesce(sum(s.quantity), 0)::BIGINT AS units_sold
    FROM products p
    LEFT JOIN shop_sales s
           ON s.product_id = p.id AND s.sold_at >= TIMESTAMP '2024-06-15' AND s.sold_at < TIMESTAMP '2025-06-15'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN stock IS NULL THEN 'unknown' WHEN stock <= 0 THEN 'out_of_stock' WHEN units_sold <= 0 THEN 'idle'
            ELSE 'selling' END AS status,
       CASE status WHEN 'selling' THEN stock::DOUBLE * 365 / units_sold WHEN 'out_of_stock' THEN 0 END AS days_of_cover
FROM sold
