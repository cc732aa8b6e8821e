-- uses: sold_lines
SELECT sold_lines.*,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS category
FROM sold_lines
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
