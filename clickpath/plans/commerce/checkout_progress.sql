-- uses: typed_events, clean_urls
SELECT
    regexp_extract(url, '/checkouts/cn/([^/?#]*)', 1) AS checkout_token,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts,
    count(DISTINCT clean_url) AS pages,
    arg_max(event, list_position(['begin_checkout', 'add_shipping_info', 'add_payment_info', 'purchase'], event))
        AS furthest_step
FROM typed_events
JOIN clean_urls ON url = page_location
WHERE checkout_token <> ''
GROUP BY ALL
