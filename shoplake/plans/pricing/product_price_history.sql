WITH changes AS (
    SELECT id AS product_id, NULL::TIMESTAMP AS valid_from, price FROM products
    UNION ALL
    SELECT product_id, changed_at, last(price ORDER BY update_id)
    FROM product_updates
    WHERE list_contains(set_columns, 'price') AND product_id IN (SELECT id FROM products)
    GROUP BY ALL
), starts AS (
    FROM changes
    QUALIFY valid_from IS NULL
         OR price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version, price, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
