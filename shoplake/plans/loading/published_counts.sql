WITH good_categories AS (
    FROM categories WHERE length(name) <= 50
), good_products AS (
    FROM products WHERE length(name) <= 100 AND (length(category) > 50) IS NOT TRUE
), good_customers AS (
    FROM shop_customers
    WHERE (length(name) > 100 OR length(email) > 100 OR length(phone) > 20) IS NOT TRUE
    QUALIFY email IS NULL OR id = min(id) OVER (PARTITION BY email)
), good_sales AS (
    FROM shop_sales
    WHERE (length(customer_name) > 100 OR length(customer_email) > 100) IS NOT TRUE
      AND (product_id IS NULL OR product_id IN (SELECT id FROM good_products))
), good_nodes AS (
    FROM street_nodes WHERE (length(kind) > 50 OR length(name) > 200 OR length(district) > 100) IS NOT TRUE
), good_edges AS (
    FROM street_edges
    WHERE (length(street) > 200 OR length(road_type) > 50) IS NOT TRUE
      AND (src IS NULL OR src IN (SELECT id FROM good_nodes))
      AND (dst IS NULL OR dst IN (SELECT id FROM good_nodes))
), detail AS (
    SELECT p.category FROM good_sales s JOIN good_products p ON p.id = s.product_id
)
SELECT 'categories' AS name, 'table' AS kind, count(*) AS n_rows FROM good_categories
UNION ALL SELECT 'products', 'table', count(*) FROM good_products
UNION ALL SELECT 'shop_customers', 'table', count(*) FROM good_customers
UNION ALL SELECT 'shop_sales', 'table', count(*) FROM good_sales
UNION ALL SELECT 'street_nodes', 'table', count(*) FROM good_nodes
UNION ALL SELECT 'street_edges', 'table', count(*) FROM good_edges
UNION ALL SELECT 'sales_detail', 'view', count(*) FROM detail
UNION ALL SELECT 'category_sales_summary', 'view', count(*) FROM (SELECT DISTINCT category FROM detail)
UNION ALL SELECT 'product_sales', 'view', count(*) FROM good_products
