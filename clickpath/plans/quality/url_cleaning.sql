-- uses: typed_events, clean_urls
SELECT
    url, clean_url, variant_id,
    count(*) FILTER (is_location) AS as_location,
    count(*) FILTER (NOT is_location) AS as_referrer
FROM (
    SELECT page_location AS url, true AS is_location FROM typed_events
    UNION ALL SELECT page_referrer, false FROM typed_events
)
JOIN clean_urls USING (url)
GROUP BY ALL
