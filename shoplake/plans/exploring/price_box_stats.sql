-- In cents, quartiles and fences are multiples of an eighth, which doubles hold exactly.
WITH boxed AS (
    SELECT category, (price * 100)::BIGINT AS cents,
           quantile_cont((price * 100)::BIGINT, [0.25, 0.5, 0.75]) OVER (PARTITION BY category) AS q
    FROM products
    WHERE category IS NOT NULL AND price IS NOT NULL
)
SELECT category, count(*) AS n, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
       least(q[1], min(cents) FILTER (cents >= q[1] - 1.5 * (q[3] - q[1]))) / 100 AS whisker_low,
       greatest(q[3], max(cents) FILTER (cents <= q[3] + 1.5 * (q[3] - q[1]))) / 100 AS whisker_high
FROM boxed
GROUP BY category, q
