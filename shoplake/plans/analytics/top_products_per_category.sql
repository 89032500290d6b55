WITH sold AS (
    SELECT p.category, p.id, p.name, coalesce(sum(s.quantity), 0)::BIGINT AS units_sold,
           coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue
    FROM products p LEFT JOIN shop_sales s ON s.product_id = p.id
    GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, id))::INT AS position,
       id, name, units_sold, revenue
FROM sold
QUALIFY position <= 10
