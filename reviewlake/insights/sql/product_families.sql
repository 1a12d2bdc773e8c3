-- Follows every chain of shared titles from every product.
-- uses: product_rows
WITH RECURSIVE titled AS (
    SELECT {'item_id': item_id, 'platform': platform} AS product,
           nullif(nfc_normalize(lower(product_name)), '') AS title, count(*) AS reviews
    FROM product_rows
    GROUP BY ALL
),
reachable AS (
    SELECT product, product AS relative FROM titled
    UNION
    SELECT reachable.product, other.product
    FROM reachable
    JOIN titled AS one ON one.product = reachable.relative
    JOIN titled AS other USING (title)
)
SELECT product.platform, product.item_id, head.platform AS family_platform,
       head.item_id AS family_item_id, count(*) OVER (PARTITION BY head) AS family_size,
       (sum(reviews) OVER (PARTITION BY head))::BIGINT AS family_reviews
FROM (SELECT product, min(relative) AS head FROM reachable GROUP BY product)
JOIN (SELECT product, sum(reviews) AS reviews FROM titled GROUP BY product) USING (product)
