-- First row per product id within each crawl file; rows without an id all kept.
SELECT row_ord, _source_file, store, city, product_id, name, price
FROM (
    SELECT *, row_number() OVER (PARTITION BY _source_file, product_id ORDER BY row_ord) AS rn
    FROM listings
    WHERE product_id IS NOT NULL AND product_id <> ''
)
WHERE rn = 1
UNION ALL
SELECT row_ord, _source_file, store, city, product_id, name, price
FROM listings
WHERE product_id IS NULL OR product_id = ''
