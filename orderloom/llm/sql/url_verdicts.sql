-- Every rule is tried on every page.
WITH sites (site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
), by_word AS (
    SELECT page_id, '*^' || word || '^*' AS pattern
    FROM (SELECT page_id, unnest(regexp_extract_all(host, '[a-z0-9]+')) AS word FROM urls)
    ANTI JOIN by_site USING (page_id)
    WHERE word IN ('ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx')
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(word) DESC, word DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_word USING (page_id)
