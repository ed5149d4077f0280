-- Crawl files and rows per (store, city) of the whole crawl table, checkpoint files included.
SELECT
    store,
    city,
    CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
    CAST(count(DISTINCT CASE WHEN contains(_source_file, 'ckpt') THEN _source_file END) AS BIGINT) AS checkpoint,
    CAST(count(*) AS BIGINT) AS rows,
    count(*) / (SELECT count(*) FROM listings) AS share
FROM listings
GROUP BY store, city
