WITH items AS (
    SELECT DISTINCT customer_email, sold_at, product_id
    FROM shop_sales
    WHERE quantity > 0 AND product_id IS NOT NULL AND sold_at IS NOT NULL AND customer_email <> ''
), support AS (
    SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
    FROM items a JOIN items b USING (customer_email, sold_at)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT pairs.*, a.n AS n_a, b.n AS n_b,
       n_both::DOUBLE * (SELECT count(DISTINCT (customer_email, sold_at)) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN support a ON a.product_id = product_a JOIN support b ON b.product_id = product_b
