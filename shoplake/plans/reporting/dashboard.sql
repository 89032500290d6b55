WITH months AS (
    SELECT strftime(sold_at, '%Y-%m') AS label, count(*) AS n, sum(total)::DECIMAL(20, 2) AS revenue
    FROM shop_sales
    WHERE sold_at >= TIMESTAMP '2024-06-15'
    GROUP BY ALL
), sold AS (
    SELECT p.id, p.name, coalesce(sum(s.quantity), 0)::BIGINT AS n, coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue
    FROM products p LEFT JOIN shop_sales s ON s.product_id = p.id
    GROUP BY ALL
)
SELECT 'month' AS section, (row_number() OVER (ORDER BY label))::INT AS position, label, n, revenue
FROM months
UNION ALL
SELECT 'top_product', (row_number() OVER (ORDER BY n DESC, id))::INT AS position, name, n, revenue
FROM sold
QUALIFY position <= 5
