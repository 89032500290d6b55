WITH dated AS (
    SELECT p.category, strftime(s.sold_at, '%Y-%m') AS month, s.customer_email,
           min(strftime(s.sold_at, '%Y-%m')) OVER (PARTITION BY p.category, s.customer_email) AS first_month
    FROM shop_sales s JOIN products p ON p.id = s.product_id
    WHERE s.sold_at IS NOT NULL
), monthly AS (
    SELECT category, month, count(DISTINCT customer_email) AS n_buyers,
           count(DISTINCT customer_email) FILTER (month = first_month) AS n_new
    FROM dated
    GROUP BY ALL
)
SELECT *, (sum(n_new) OVER (PARTITION BY category ORDER BY month))::BIGINT AS n_to_date FROM monthly
