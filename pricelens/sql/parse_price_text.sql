-- Price text to number: commas removed, first unsigned decimal, none gives null.
SELECT
    row_ord,
    price AS price_text,
    TRY_CAST(NULLIF(regexp_extract(replace(price, ',', ''), '([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS price_value
FROM listings
