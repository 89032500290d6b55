WITH extremes AS (
    SELECT min(price)::DOUBLE AS lowest, max(price)::DOUBLE AS highest FROM products HAVING count(price) > 0
), bins AS (
    SELECT unnest(range(15))::INT AS bin, lowest - if(lowest = highest, 0.5, 0) AS lo,
           highest + if(lowest = highest, 0.5, 0) AS hi
    FROM extremes
), edges AS (
    SELECT bin, bin * ((hi - lo) / 15) + lo AS lower, if(bin = 14, hi, (bin + 1) * ((hi - lo) / 15) + lo) AS upper
    FROM bins
)
SELECT bin, lower, upper, count(price) AS n
FROM edges LEFT JOIN products ON price::DOUBLE >= lower AND (price::DOUBLE < upper OR bin = 14)
GROUP BY ALL
