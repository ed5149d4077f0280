-- Raw listings: rows of crawl files that are not checkpoints, missing-value words as null.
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
