WITH sums AS (
    SELECT category, count(price) AS n, (sum(price) * 100)::HUGEINT AS cents, min(price) AS min_price,
           max(price) AS max_price, coalesce(sum(stock), 0)::BIGINT AS total_stock
    FROM products
    WHERE category IS NOT NULL
    GROUP BY category
), divided AS (
    SELECT *, abs(cents) // nullif(n, 0) AS whole, 2 * (abs(cents) % nullif(n, 0)) AS twice_rest FROM sums
)
-- The mean is rounded half to even in whole cents, so no floating point is involved.
SELECT category, n AS n_prices,
       (sign(cents) * (whole + (twice_rest + whole % 2 > n)::INT)::BIGINT * 0.01)::DECIMAL(10, 2) AS mean_price,
       min_price, max_price, total_stock
FROM divided
