-- uses: new_sessions
SELECT
    CASE grouping(country, region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END
        AS geo_level,
    grouping(device_category) = 0 AS by_device,
    country, region, city, device_category,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (session_with_purchase = 1) AS purchase_sessions,
    coalesce(sum(purchase_value), 0) AS revenue
FROM new_sessions
GROUP BY ROLLUP (country, region, city), ROLLUP (device_category)
HAVING count(*) > 0
