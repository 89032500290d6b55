WITH members AS (
    SELECT id, email, registered_at, strftime(registered_at, '%Y-%m') AS cohort,
           count(*) OVER (PARTITION BY strftime(registered_at, '%Y-%m')) AS cohort_size
    FROM shop_customers
    WHERE registered_at IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY email)
)
SELECT m.cohort, date_diff('month', m.registered_at, s.sold_at)::INT AS month_offset, m.cohort_size,
       count(DISTINCT m.id) AS n_buyers, count(*) AS n_sales, coalesce(sum(s.total), 0)::DECIMAL(20, 2) AS revenue
FROM members m JOIN shop_sales s ON s.customer_email = m.email
WHERE month_offset >= 0
GROUP BY ALL
