-- In cents, quartiles and fences are multiples of an eighth, which doubles hold exactly.
WITH priced AS (
    SELECT *, (price * 100)::BIGINT AS cents FROM products
), boxes AS (
    SELECT category, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high FROM priced GROUP BY category
)
SELECT id, name, category, price, low / 100 AS q1, high / 100 AS q3, if(cents < low, 'low', 'high') AS side
FROM priced JOIN boxes USING (category)
WHERE cents NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
