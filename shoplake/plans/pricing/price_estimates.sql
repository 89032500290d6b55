SELECT id, category, stock,
       CASE category WHEN 'Electrónicos' THEN 200 WHEN 'Gaming' THEN 150 WHEN 'Accesorios' THEN 50 ELSE 100 END
           AS base_price,
       CASE WHEN stock IS NOT NULL THEN greatest(0.5, 1 - stock / 100) END AS stock_factor,
       round(base_price * (1 + stock_factor), 2) AS predicted_price, 0.85::DOUBLE AS confidence
FROM products
