-- The chain with the most processed listings: priced rows and mean price per city.
WITH raw AS (
    SELECT
        row_ord,
        CASE WHEN store IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE store END AS store,
        CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE city END AS city,
        CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE name END AS name,
        CASE WHEN brand IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE brand END AS brand,
        CASE WHEN category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE category END AS category,
        CASE WHEN subcategory IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE subcategory END AS subcategory,
        CASE WHEN price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE price END AS price,
        CASE WHEN sale_price IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE sale_price END AS sale_price,
        CASE WHEN currency IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE currency END AS currency,
        CASE WHEN quantity IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE quantity END AS quantity,
        CASE WHEN unit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE unit END AS unit,
        CASE WHEN price_per_unit IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE price_per_unit END AS price_per_unit,
        CASE WHEN in_stock IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE in_stock END AS in_stock,
        CASE WHEN image_url IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE image_url END AS image_url,
        CASE WHEN product_url IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE product_url END AS product_url,
        CASE WHEN barcode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE barcode END AS barcode,
        CASE WHEN description IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE description END AS description,
        CASE WHEN scraped_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE scraped_at END AS scraped_at,
        CASE WHEN extra IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE extra END AS extra
    FROM listings
    WHERE NOT contains(_source_file, 'ckpt')
),
num AS (
    SELECT
        row_ord,
        CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(sale_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(sale_price AS DOUBLE) END AS sale_price,
        CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(quantity AS DOUBLE) END AS quantity,
        CASE WHEN regexp_full_match(price_per_unit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(price_per_unit AS DOUBLE) END AS price_per_unit,
        CASE WHEN lower(in_stock) IN ('true', '1', 'yes') THEN TRUE WHEN lower(in_stock) IN ('false', '0', 'no') THEN FALSE END AS in_stock,
        CASE
            WHEN regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
            THEN timezone('UTC', TRY_CAST(
                CASE WHEN regexp_matches(scraped_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN scraped_at ELSE scraped_at || '+00:00' END
                AS TIMESTAMPTZ))
        END AS scraped_at
    FROM raw
),
typed AS (
    SELECT
        r.row_ord, r.store, r.city, r.product_id, r.name, r.brand, r.category, r.subcategory,
        CASE WHEN isinf(n.price) THEN NULL ELSE n.price END AS price,
        CASE WHEN isinf(n.sale_price) THEN NULL ELSE n.sale_price END AS sale_price,
        r.currency,
        CASE WHEN isinf(n.quantity) THEN NULL ELSE n.quantity END AS quantity,
        r.unit,
        CASE WHEN isinf(n.price_per_unit) THEN NULL ELSE n.price_per_unit END AS price_per_unit,
        n.in_stock, r.image_url, r.product_url, r.barcode, r.description, n.scraped_at, r.extra
    FROM raw r JOIN num n USING (row_ord)
),
survivors AS (
    SELECT min(row_ord) AS row_ord FROM typed GROUP BY store, city, product_id, name, brand, category, subcategory, price, sale_price, currency, quantity, unit, price_per_unit, in_stock, image_url, product_url, barcode, description, scraped_at, extra
),
kept AS (
    SELECT t.row_ord, t.store, t.city, t.product_id,
           (t.product_id IS NULL OR t.product_id = '') AS unkeyed,
           row_number() OVER (PARTITION BY t.store, t.product_id ORDER BY t.row_ord) AS rn
    FROM typed t JOIN survivors s USING (row_ord)
),
processed AS (
    SELECT t.row_ord, t.store, t.city, t.name, t.category,
           CASE WHEN t.price BETWEEN 1 AND 500000 THEN t.price END AS price
    FROM typed t JOIN kept k USING (row_ord)
    WHERE k.unkeyed OR k.rn = 1
)
, top AS (
    SELECT store FROM processed WHERE store IS NOT NULL GROUP BY store ORDER BY count(*) DESC, store LIMIT 1
)
SELECT city, CAST(count(*) AS BIGINT) AS priced, avg(price) AS mean_price
FROM processed
WHERE store = (SELECT store FROM top) AND price IS NOT NULL AND city IS NOT NULL
GROUP BY city
