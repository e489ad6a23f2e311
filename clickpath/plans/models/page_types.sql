-- The page type of every raw or cleaned URL that some rule fits.
-- uses: clean_urls
WITH rules (strength, pattern, page_type) AS (
    -- The page rules, strongest first.
    VALUES
        (1, '^https?://[^/]+/(\?|#|\z)', 'home'),
        (2, '/products?/', 'products'),
        (3, '/collections/', 'collection'),
        (4, '/blogs/', 'blogs'),
        (5, '/account', 'account'),
        (6, '/cart', 'cart_page'),
        (7, '/checkouts/', 'checkouts'),
        (8, 'search', 'search'),
        (9, '/policies/', 'policies'),
        (10, '/pages/', 'generic_page')
)
SELECT url, arg_min(page_type, strength) AS page_type
FROM (SELECT url FROM clean_urls UNION SELECT clean_url FROM clean_urls)
JOIN rules ON regexp_matches(url, pattern)
GROUP BY url
