-- uses: timed_visits
SELECT
    v.variant_id,
    c.variant_id IS NOT NULL AS in_catalog,
    c.product_id, c.variant_title, c.list_price,
    count(*) AS visits,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (list_contains(event_names, 'add_to_cart')) AS cart_visits,
    avg(time_on_page_micros) / 1e6 AS mean_seconds
FROM timed_visits AS v
LEFT JOIN product_variants AS c ON CAST(c.variant_id AS VARCHAR) = v.variant_id
WHERE v.variant_id IS NOT NULL
GROUP BY ALL
