WITH links (table_name, column_name, row_id, missing_id) AS (
    SELECT 'shop_sales', 'product_id', id, product_id FROM shop_sales
    UNION SELECT 'sale_inserts', 'product_id', insert_id, product_id FROM sale_inserts
    UNION SELECT 'product_updates', 'product_id', update_id, product_id FROM product_updates
    UNION SELECT 'product_vectors', 'product_id', product_id, product_id FROM product_vectors
    UNION SELECT 'street_edges', 'src', id, src FROM street_edges
    UNION SELECT 'street_edges', 'dst', id, dst FROM street_edges
)
SELECT *
FROM links
WHERE missing_id IS NOT NULL
  AND if(column_name = 'product_id',
         missing_id NOT IN (SELECT id FROM products),
         missing_id NOT IN (SELECT id FROM street_nodes))
