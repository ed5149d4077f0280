-- Collection handles in sitemap loc entries that the chain does not know yet.
WITH locs AS (
    SELECT store, unnest(regexp_extract_all(body, '<loc>\s*(.*?)\s*</loc>', 1)) AS loc
    FROM captures
    WHERE kind = 'sitemap'
),
found AS (
    SELECT DISTINCT store, regexp_extract(regexp_extract(loc, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '^/collections/([^/]+)$', 1) AS handle
    FROM locs
)
SELECT f.store, f.handle
FROM found f
WHERE f.handle <> ''
  AND NOT EXISTS (SELECT 1 FROM known_handles k WHERE k.store = f.store AND k.handle = f.handle)
