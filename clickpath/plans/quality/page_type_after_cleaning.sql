-- uses: all_pages, page_types
SELECT
    all_pages.page_type AS raw_page_type,
    coalesce(page_types.page_type, 'other') AS clean_page_type,
    count(*) AS events,
    count(DISTINCT page_location_og) AS raw_urls,
    count(DISTINCT page_location) AS clean_urls
FROM all_pages
LEFT JOIN page_types ON page_types.url = all_pages.page_location
GROUP BY ALL
