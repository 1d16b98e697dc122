WITH pc AS (SELECT p.product_id, coalesce(c.product_category_name_english, p.product_category_name) AS category,
             c.product_category_name_english IS NOT NULL AS translated
      FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name)
SELECT product_id, category, translated FROM pc
