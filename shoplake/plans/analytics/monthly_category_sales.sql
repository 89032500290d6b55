WITH months AS (
    SELECT p.category, date_trunc('month', s.sold_at) AS start, count(*) AS n_sales,
           sum(s.quantity)::BIGINT AS units_sold, coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue
    FROM shop_sales s JOIN products p ON p.id = s.product_id
    WHERE s.sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, strftime(m.start, '%Y-%m') AS month, m.n_sales, m.units_sold, m.revenue,
       m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.start), 0)::DOUBLE AS revenue_share,
       a.revenue AS revenue_prev_month, b.revenue AS revenue_prev_year
FROM months m
LEFT JOIN months a ON a.category IS NOT DISTINCT FROM m.category AND a.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.category IS NOT DISTINCT FROM m.category AND b.start = m.start - INTERVAL 1 YEAR
