-- uses: fact_reviews, dim_product
SELECT fact_reviews.*, brand, product_name, skin_type, formula
FROM fact_reviews JOIN dim_product USING (product_key)
