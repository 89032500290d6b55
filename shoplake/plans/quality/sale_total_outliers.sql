-- In cents, quartiles and fences are multiples of an eighth, which doubles hold exactly.
WITH charged AS (
    SELECT *, (total * 100)::BIGINT AS cents FROM shop_sales
), boxes AS (
    SELECT product_id, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM charged
    GROUP BY product_id
)
SELECT id AS sale_id, product_id, total, low / 100 AS q1, high / 100 AS q3, if(cents < low, 'low', 'high') AS side
FROM charged JOIN boxes USING (product_id)
WHERE cents NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
